"""Check that the models beat naive baselines on held-out data, and that this data does not leak into training."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from statistics import fmean

import pytest

from rollbook.definitions import with_common_ctes
from rollbook.model import ENROLLMENTS
from rollbook.plans.models import queries
from rollbook.plans.models.grading import predict_later_grades
from rollbook.plans.models.recommendation import recommend_courses
from tests.awkward import generate_edge_case_exports
from tests.campus import make_enrollment
from tests.support import (
    collect_multiset,
    make_df,
    run_duckdb_query,
    to_tuples,
    write_exports,
)

CUTOFF = date(2026, 8, 1)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def two_futures(tmp_path):
    """Return a factory for two edge-case export directories that differ only in enrollments from a cutoff date onward or with no date."""

    def write_export_pair(cutoff_date, transform):
        tables = generate_edge_case_exports(seed=9)
        modified_rows = [
            transform(row) if (row[4] or date.max) >= cutoff_date else row
            for row in tables[ENROLLMENTS]
        ]
        modified_tables = tables | {ENROLLMENTS: modified_rows}
        return write_exports(tmp_path / "one", tables), write_exports(
            tmp_path / "other", modified_tables
        )

    return write_export_pair


def exactly(export_dir, query):
    return to_tuples(run_duckdb_query(export_dir, with_common_ctes(query)))


def courses_taken(export_dir, predicate):
    courses_by_student = defaultdict(set)
    query = f"SELECT student_id, course_id FROM enrollments WHERE student_id || course_id IS NOT NULL AND {predicate}"
    for student, course in exactly(export_dir, query):
        courses_by_student[student].add(course)
    return courses_by_student


def assert_well_formed(recommendations, courses_by_student):
    recommendations_by_student = defaultdict(list)
    for row in sorted(recommendations, key=lambda row: row.course_rank):
        recommendations_by_student[row.student_id].append(row)
    known_courses = set().union(*courses_by_student.values())
    assert set(recommendations_by_student) <= set(courses_by_student)
    for student, courses in courses_by_student.items():
        rows = recommendations_by_student[student]
        assert [row.course_rank for row in rows] == list(
            range(1, min(5, len(known_courses) - len(courses)) + 1)
        )
        assert len({row.course_id for row in rows} & known_courses - courses) == len(
            rows
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_grade_predictions_beat_base_rate_baseline(spark, sample):
    graded_sql_fragment = "FROM sign_ups WHERE points IS NOT NULL AND enrollment_date"
    [(base_rate,)] = exactly(
        sample,
        f"SELECT avg((points > 3.5)::INTEGER) {graded_sql_fragment} < '{CUTOFF}'",
    )
    holdout_rows = exactly(
        sample,
        f"SELECT {', '.join(ENROLLMENTS.columns)}, points > 3.5 {graded_sql_fragment} >= '{CUTOFF}'",
    )
    predictions = queries.grade_a_prediction(spark, sample).collect()
    assert Counter(row[:-1] for row in predictions) == Counter(holdout_rows)
    brier_score = fmean((row.probability - row.is_a) ** 2 for row in predictions)
    assert brier_score <= 0.7 * fmean(
        (base_rate - row.is_a) ** 2 for row in predictions
    )


def test_holdout_grades_do_not_leak_into_predictions(spark, two_futures):
    export_dirs = two_futures(
        CUTOFF, lambda row: (*row[:6], {"A": "F", "B": "A"}.get(row[6], row[6]))
    )
    original, modified = (
        {row[:6]: row[-1] for row in queries.grade_a_prediction(spark, path).collect()}
        for path in export_dirs
    )
    assert original == pytest.approx(modified, abs=1e-12)
    assert all(0 < probability < 1 for probability in original.values())


@pytest.mark.parametrize(
    ("grades", "chance"), [([], 1 / 2), (["A", "A-"], 3 / 4), (["A", "F"], 1 / 2)]
)
def test_grade_predictions_with_minimal_training_data(spark, grades, chance):
    rows = [
        *(make_enrollment("early", grade=grade) for grade in grades),
        make_enrollment("late", student=None, day=CUTOFF),
    ]
    (prediction,) = predict_later_grades(
        make_df(spark, ENROLLMENTS, rows), CUTOFF
    ).collect()
    assert prediction.probability == pytest.approx(chance)


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_courses, holdout_courses = (
        courses_taken(sample, f"enrollment_date {op} '{CUTOFF}'") for op in ("<", ">=")
    )
    recommendations = queries.course_recommendations(spark, sample).collect()
    assert_well_formed(recommendations, train_courses)

    student_counts = Counter(
        course for courses in train_courses.values() for course in courses
    )
    popular_courses = sorted(
        student_counts, key=lambda course: (-student_counts[course], course)
    )
    baseline_hits = sum(
        len(
            holdout_courses[student].intersection(
                islice(
                    (course for course in popular_courses if course not in courses), 5
                )
            )
        )
        for student, courses in train_courses.items()
    )
    assert (
        sum(row.course_id in holdout_courses[row.student_id] for row in recommendations)
        >= 1.8 * baseline_hits
    )


def test_holdout_and_undated_rows_do_not_leak_into_recommendations(spark, two_futures):
    export_dirs = two_futures(CUTOFF, lambda row: (*row[:2], "CRS-2", *row[3:]))
    original, modified = (
        queries.course_recommendations(spark, path).collect() for path in export_dirs
    )
    assert Counter(original) == Counter(modified)
    assert_well_formed(
        original, courses_taken(export_dirs[0], f"enrollment_date < '{CUTOFF}'")
    )


def test_recommends_remaining_courses_when_student_has_taken_nearly_all(shuffling):
    courses = [f"C{i}" for i in range(2_500)]
    courses_by_student = {
        "all": set(courses),
        "nearly all": set(courses[3:]),
        "one": {"C7"},
        "loner": {"elsewhere"},
    }
    pairs = [
        (student, course)
        for student, student_courses in courses_by_student.items()
        for course in student_courses
    ]
    recommendations_df = recommend_courses(
        make_df(shuffling, "student_id string, course_id string", pairs)
    )
    assert_well_formed(recommendations_df.collect(), courses_by_student)


def test_forecast_beats_daily_mean_baseline(spark, sample):
    query = """
        SELECT department_id, enrollment_date, count(*) FROM sign_ups JOIN member_courses USING (course_id)
        WHERE department_id IS NOT NULL AND year(enrollment_date) = 2026
        GROUP BY ALL
    """
    daily_counts, train_totals = Counter(), Counter()
    for department, day, count in exactly(sample, query):
        daily_counts[department, day] = count
        train_totals += {department: count * (day.month < 12)}
    holdout_keys = [
        (department, date(2026, 12, day))
        for department in train_totals
        for day in range(1, 32)
    ]

    forecasts = queries.enrollment_forecast(spark, sample).collect()
    assert Counter(row[:3] for row in forecasts) == Counter(
        (*key, daily_counts[key]) for key in holdout_keys
    )
    total_abs_error = sum(
        abs(row.predicted_enrollments - row.actual_enrollments) for row in forecasts
    )
    assert total_abs_error <= 0.75 * sum(
        abs(train_totals[key[0]] / 334 - daily_counts[key]) for key in holdout_keys
    )


def test_holdout_enrollments_do_not_leak_into_forecast(spark, two_futures):
    export_dirs = two_futures(
        date(2026, 12, 1), lambda row: (*row[:4], date(2026, 12, 9), *row[5:])
    )
    original, modified = (
        collect_multiset(
            queries.enrollment_forecast(spark, path).drop("actual_enrollments")
        )
        for path in export_dirs
    )
    assert original == modified
    assert min(predicted for *_, predicted in original) >= 0

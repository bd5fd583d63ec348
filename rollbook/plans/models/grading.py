"""Grade models based on course, student and instructor effects."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.grades import grade_tenths, in_grade_band
from rollbook.operators.codes import DictionaryEncoder
from rollbook.operators.effects import fit_effects, with_total_effect
from rollbook.sources.scratch import materialize, materialize_with_metrics

# Shrinkage strength per ID column, as a pseudo-count of average grades. Students vary the most and
# instructors the least, so student effects need the least regularization and instructor effects the most.
_PRIORS = {"course_id": 3.0, "student_id": 1.0, "instructor_id": 10.0}


def estimate_course_difficulty(
    enrollments: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Return each course's mean grade points, both raw and adjusted for student ability.

    A low ``adjusted_points`` indicates a difficult course, even if strong students raise its raw mean.
    """
    priors = {"course_id": 0.0, "student_id": 1.0}
    valid_enrollments = enrollments.dropna(subset=list(priors))
    encoder = DictionaryEncoder.of(valid_enrollments, list(priors))
    grades = materialize(
        encoder.encode(
            _with_grade_points(valid_enrollments).select(*priors, "value"),
            valid_enrollments,
        ),
        "grades",
    )
    course_effects = fit_effects(grades, priors, num_iterations)["course_id"]
    course_means = grades.groupBy("course_id").agg(
        F.expr("count(*) AS graded_enrollments"), F.expr("avg(value) AS mean_points")
    )
    return encoder.decode(
        course_means.join(
            course_effects.withColumnRenamed("effect", "adjusted_points"), "course_id"
        ),
        "course_id",
    )


@dataclass(frozen=True)
class GradeAModel:
    """Logistic model of the probability of an A, given the summed course, student and instructor effects."""

    effects: dict[str, DataFrame]
    intercept: float
    slope: float

    @classmethod
    def fit(cls, enrollments: DataFrame) -> GradeAModel:
        """Fit the model on enrollments that have a letter grade.

        The effects are fitted to grade points, which are more informative than the binary ``is_a`` label.
        """
        graded = _with_grade_points(enrollments).select(
            *_PRIORS, "value", in_grade_band("a").alias("is_a")
        )
        grades, metrics = materialize_with_metrics(
            graded, "grades", mean=F.avg("value")
        )
        effects = fit_effects(
            grades.withColumn("value", F.col("value") - (metrics["mean"] or 0.0)),
            _PRIORS,
            sweeps=1,
        )
        return cls(effects, *_fit_lda(with_total_effect(grades, effects)))

    def predict(
        self, enrollments: DataFrame, profile: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``probability`` column, rounded to six decimal places. The three ID columns are the only features."""
        log_odds = self.intercept + self.slope * F.col("total_effect")
        scored = with_total_effect(enrollments, self.effects, profile)
        return scored.withColumn(
            "probability", F.round(1 / (1 + F.exp(-log_odds)), 6)
        ).drop("total_effect")


def predict_later_grades(enrollments: DataFrame, cutoff: date) -> DataFrame:
    """Train on grades before ``cutoff`` and return the rest with their label (``is_a``) and predicted probability."""
    model = GradeAModel.fit(enrollments.filter(F.col("enrollment_date") < cutoff))
    holdout = enrollments.filter(
        (F.col("enrollment_date") >= cutoff) & grade_tenths().isNotNull()
    )
    return model.predict(
        holdout.distinct().withColumn("is_a", in_grade_band("a")), profile=holdout
    )


def _with_grade_points(enrollments: DataFrame) -> DataFrame:
    return (
        enrollments.filter(grade_tenths().isNotNull())
        .distinct()
        .withColumn("value", grade_tenths() / 10)
    )


def _fit_lda(scored: DataFrame) -> tuple[float, float]:
    """Return the intercept and slope of the log odds of an A, using single-pass linear discriminant analysis."""
    moments = scored.groupBy("is_a").agg(
        F.expr("count(*) AS size"),
        F.expr("avg(total_effect) AS mean"),
        F.expr("var_pop(total_effect) AS variance"),
    )
    class_stats = {row.is_a: row for row in moments.collect()}
    class_counts = {
        is_a: class_stats[is_a].size if is_a in class_stats else 0
        for is_a in (True, False)
    }
    prior_log_odds = math.log((class_counts[True] + 1) / (class_counts[False] + 1))
    if len(class_stats) < 2:
        return prior_log_odds, 0.0
    # Add a pseudo-observation one grade point from its class mean to regularize the slope on small samples.
    pooled_variance = (
        1 + sum(row.size * row.variance for row in class_stats.values())
    ) / (1 + sum(class_counts.values()))
    slope = (class_stats[True].mean - class_stats[False].mean) / pooled_variance
    return (
        prior_log_odds - slope * (class_stats[True].mean + class_stats[False].mean) / 2,
        slope,
    )

"""Model entry points for a folder of exports. Predictive models train on earlier data and predict later outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import YEAR
from rollbook.functions.dates import Period
from rollbook.model import COURSES, ENROLLMENTS
from rollbook.plans.models import forecast, grading, recommendation
from rollbook.sources.exports import Exports, read_tables

DEFAULT_TRAINING_CUTOFF = date(YEAR, 8, 1)
DEFAULT_TRAINING_PERIOD = Period(date(YEAR, 1, 1), date(YEAR, 11, 30))
DEFAULT_FORECAST_HORIZON = Period(date(YEAR, 12, 1), date(YEAR, 12, 31))


def course_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each course's difficulty from its mean grade, adjusted for student ability."""
    return grading.estimate_course_difficulty(Exports(spark, folder).read(ENROLLMENTS))


def grade_a_prediction(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of an A for graded enrollments on or after ``cutoff``, training on earlier grades."""
    return grading.predict_later_grades(
        Exports(spark, folder).read(ENROLLMENTS), cutoff
    )


def course_recommendations(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five new courses per student, based on enrollments before ``cutoff``."""
    training_enrollments = (
        Exports(spark, folder)
        .read(ENROLLMENTS)
        .filter(F.col("enrollment_date") < cutoff)
    )
    return recommendation.recommend_courses(training_enrollments)


def enrollment_forecast(
    spark: SparkSession,
    folder: str,
    training: Period = DEFAULT_TRAINING_PERIOD,
    horizon: Period = DEFAULT_FORECAST_HORIZON,
) -> DataFrame:
    """Return forecast and actual daily enrollments for each teaching department."""
    return forecast.forecast_enrollments(
        *read_tables(spark, folder, ENROLLMENTS, COURSES), training, horizon
    )

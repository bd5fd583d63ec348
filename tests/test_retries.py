"""Check that results are unaffected when tasks fail midway and retry with a different row order."""

from pyspark import TaskContext

from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.numbering import number_rows
from tests.support import collect_multiset


def inject_transient_failure(df):
    def fail_once_then_reverse_rows(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch if is_first_attempt else batch[::-1]
        if is_first_attempt:
            raise ConnectionError("this attempt is lost")

    return df.mapInArrow(fail_once_then_reverse_rows, df.schema)


def test_row_numbers_counts_and_salted_joins_are_correct_after_task_retries(
    shuffling, store
):
    df = shuffling.range(3_000, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_lookups(
        inject_transient_failure(df), Lookup(shuffling.range(3_000).toDF("key"), "key")
    )
    published_df = store.publish_table(
        "numbered",
        inject_transient_failure(
            number_rows(inject_transient_failure(joined_df), "number")
        ),
    )

    assert store.latest().row_count("numbered") == 3_000
    assert (
        collect_multiset(published_df, "id + 1")
        == collect_multiset(published_df, "number")
        == {(number,): 1 for number in range(1, 3_001)}
    )

"""Convert texts to token templates, masking numbers, units and names with typed placeholders.

Words are classified without context, so a passage has the same template wherever it appears. Punctuation is
dropped. A name is any capitalised word that is not a common sentence opener. A name or a spelled-out number of two
or three words is a single token, so "Mary Ann" matches "Tom" and "twenty-five" matches "12".
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.text import null_to_empty

# Kana and ideographs are tokenized per character, since these scripts do not separate words with spaces.
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{4e00}-\x{9fff}"
TOKEN_PATTERN = rf"(?:[A-Za-z]++|[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]])++|\p{{N}}++(?:[.,]\p{{N}}++)*+|[{_CJK_RANGES}%$€£¥°]"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of money, length, mass, volume and time. COUNTED_UNITS also match with a plural "s"; OTHER_UNITS match as is.
COUNTED_UNITS = """
    dollar cent euro pound millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    gram kilogram ounce ton milliliter liter litre cup pint gallon second minute hour day week month year degree
"""
OTHER_UNITS = "% $ € £ ¥ ° percent inch inches foot feet mm cm m km ft mph mg g kg oz lb lbs ml l sec min hr hrs"
SENTENCE_OPENERS = """
    a an the this that these those each every all some no i you he she it we they his her its their there
    what which who when where why how if then and but or so as at by for from in of on to with after before
    is are was were do does did can will find calculate compute solve let suppose given
"""

_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"


def with_template(df: DataFrame, *, mask_names: bool = True) -> DataFrame:
    """Replace ``text`` with parallel arrays of its case-folded ``tokens`` and their ``template``.

    ``template`` holds the hash of each token's placeholder, or of the token itself if it is not masked. Also adds
    ``bounds``, the word offset of each token followed by the total word count, and ``words``, the individual
    case-folded words.
    """

    def hash_masked_word(raw: Column, folded: Column) -> Column:
        starts_with_digit = (folded >= "0") & (folded < ":")
        placeholder = F.when(
            starts_with_digit | folded.isin(_uppercase_words(NUMBER_WORDS)), _NUMBER
        )
        placeholder = placeholder.when(folded.isin(_unit_tokens()), _UNIT)
        if mask_names:
            is_capitalised = folded.startswith(F.left(raw, F.lit(1))) & (raw != folded)
            placeholder = placeholder.when(
                is_capitalised & ~folded.isin(_uppercase_words(SENTENCE_OPENERS)), _NAME
            )
        return F.xxhash64(placeholder.otherwise(folded))

    return (
        df.withColumn(
            "written",
            F.regexp_extract_all(null_to_empty("text"), F.lit(TOKEN_PATTERN), 0),
        )
        .withColumn("folded", F.transform("written", lambda word: F.upper(word)))
        .withColumn("codes", F.zip_with("written", "folded", hash_masked_word))
        .withColumn(
            "bounds",
            F.filter(
                F.expr("sequence(0, size(codes))"),
                lambda place: ~_continues_token(place),
            ),
        )
        .withColumn("firsts", F.expr("slice(bounds, 1, size(bounds) - 1)"))
        .withColumn("tokens", F.transform("firsts", _build_compound_token))
        .withColumn("template", F.expr("transform(firsts, place -> codes[place])"))
        .withColumnRenamed("folded", "words")
        .drop("text", "written", "codes", "firsts")
    )


def canonical_slot_value(token: Column) -> Column:
    """Normalise a slot's token. Names are reduced to their first word, as a text may use the full name only once."""
    return F.substring_index(token, " ", 1)


def _continues_token(place: Column) -> Column:
    """Check whether a word continues the preceding name or number.

    Runs of four or more words are treated as lists or titles and are not merged.
    """

    def same_code_at(*offsets: int) -> Column:
        return reduce(
            and_,
            (
                F.get("codes", place + offset).eqNullSafe(F.get("codes", place))
                for offset in offsets
            ),
        )

    is_name = F.get("codes", place) == F.xxhash64(F.lit(_NAME))
    is_mergeable = F.coalesce(
        is_name | F.get("folded", place).isin(_uppercase_words(NUMBER_WORDS)),
        F.lit(False),
    )
    return (
        same_code_at(-1)
        & is_mergeable
        & ~(same_code_at(-3, -2) | same_code_at(-2, 1) | same_code_at(1, 2))
    )


def _build_compound_token(place: Column, number: Column) -> Column:
    """Join a token's words, using spaces for names and hyphens for numbers."""
    num_words = F.col("bounds")[number + 1] - place
    separator = F.when(
        F.col("codes")[place] == F.xxhash64(F.lit(_NAME)), " "
    ).otherwise("-")
    phrase = F.call_function(
        "array_join", F.slice("folded", place + 1, num_words), separator
    )
    return F.when(num_words == 1, F.col("folded")[place]).otherwise(phrase)


def _unit_tokens() -> list[str]:
    return [
        *(
            unit + suffix
            for unit in _uppercase_words(COUNTED_UNITS)
            for suffix in ("", "S")
        ),
        *_uppercase_words(OTHER_UNITS),
    ]


def _uppercase_words(words: str) -> list[str]:
    return words.upper().split()

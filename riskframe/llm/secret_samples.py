"""Synthetic training samples for the randomness model, used when no labelled samples are provided.

Random strings are seeded hashes encoded in the alphabets used for secret keys. Ordinary identifiers
combine corpus or programming words in common naming styles, so that long words in the corpus's
languages are not misclassified as keys. A few are a single repeated character, like separator lines
and masked values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    elt,
    explode,
    get,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sha2,
    split,
    substring,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from riskframe.llm.secrets import TOKEN_CHARACTERS
from riskframe.llm.tasks import text_or_empty

# Words that are common in variable names, file names and URL paths.
_PROGRAMMING_WORDS = """
    abstract access account adapter address api application array async attribute auth backup base
    buffer builder button cache callback check child class client column command common component
    config connection container content context controller count create current customer data
    database default delete description development directory display document download element
    email engine environment error event exception execute export factory field file filter format
    function generate get global group handler header helper http image import index info input
    instance interface internal item java json key label layout length library license list listener
    load local logger main manager map max message method model module name network node number
    object option order output package page parameter parser path payment policy process product
    project property provider public query queue read record release request resource response
    result schema search security server service session set settings size source state status
    storage stream string support system table target template test thread time type update user
    util validate value version view window worker wrapper write
""".split()

_MAX_CORPUS_WORDS = 5_000
_MAX_WORD_LENGTH = 40


def generate_labelled_samples(
    docs: DataFrame, n_samples: int = 20_000, max_documents: int = 2_000
) -> DataFrame:
    """Generate ``n_samples`` rows (sample, is_random) for each class.

    Uses at most 5,000 corpus words, from about ``max_documents`` texts sampled by hash.
    """
    ids_df = docs.sparkSession.range(n_samples)
    random_df = ids_df.select(
        _random_string().alias("sample"), lit(True).alias("is_random")
    )
    words = _sample_corpus_words(docs, max_documents) or _PROGRAMMING_WORDS
    char_index = _draw("character", len(TOKEN_CHARACTERS))
    filler = repeat(substring(lit(TOKEN_CHARACTERS), char_index + 1, 1), 16)
    non_random = when(_draw("filler", 16) == 0, filler).otherwise(
        _random_identifier(words)
    )
    return random_df.union(ids_df.select(non_random, lit(False)))


def _sample_corpus_words(docs: DataFrame, max_documents: int) -> list[str]:
    modulus = docs.count() // max_documents + 1
    sample_df = docs.select(text_or_empty().alias("text")).filter(
        xxhash64("text") % modulus == 0
    )
    matches = regexp_extract_all(
        "text", lit(rf"\b[A-Za-z][a-z]{{1,{_MAX_WORD_LENGTH}}}\b"), 0
    )
    words_df = sample_df.select(explode(matches).alias("word")).select(
        lower("word").alias("word")
    )
    vocabulary_df = (
        words_df.distinct().orderBy(xxhash64("word"), "word").limit(_MAX_CORPUS_WORDS)
    )
    return [row.word for row in vocabulary_df.collect()]


def _draw(salt: str, n_choices: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(n_choices)).cast("int")


def _random_choice(salt: str, *choices: Column) -> Column:
    return elt(_draw(salt, len(choices)) + 1, *choices)


def _random_string() -> Column:
    hex_digest = sha2(col("id").cast("string"), 512)
    base64 = regexp_replace(F.base64(unhex(hex_digest)), r"[\s=]", "")
    encoded = _random_choice(
        "alphabet",
        _random_choice("case", hex_digest, upper(hex_digest)),
        base64,
        translate(base64, "+/", "-_"),
        regexp_replace(base64, "[^A-Za-z0-9]", ""),
        regexp_replace(base64, "[^A-Z0-9]", ""),
        regexp_replace(base64, "[^a-z0-9]", ""),
    )
    return substring(encoded, 1, 32)


def _random_identifier(corpus_words: list[str]) -> Column:
    def sample_word(position: int) -> Column:
        choices = (
            get(split(lit(" ".join(words)), " "), _draw(f"word {position}", len(words)))
            for words in (corpus_words, _PROGRAMMING_WORDS)
        )
        return _random_choice("vocabulary", *choices)

    number = substring(_draw("number", 10**8).cast("string"), 1, _draw("digits", 8) + 1)
    parts = array(
        sample_word(0),
        sample_word(1),
        sample_word(2),
        when(_draw("numbered", 4) == 0, number),
    )
    spaced = array_join(parts, " ")
    cased = _random_choice("case", spaced, initcap(spaced), upper(spaced))
    separator = _random_choice("separator", *map(lit, ("", "", "_", "-", "/")))
    return replace(cased, lit(" "), separator)

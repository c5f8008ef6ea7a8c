"""Synthetic labelled findings for training a secret scanner before real labelled data is available.

Each finding combines a value type with a context type. All values are derived from hashes of
row ids, so none is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    format_string,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    sha2,
    split,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from groundtime.llm.frames import materialise
from groundtime.llm.secret_scan import DICTIONARY_WORDS, ISSUER_PREFIXES

_SECRET_NAMES = "api_key apiKey token TOKEN access_token password DB_PASSWORD client_secret Bearer".split()
_BENIGN_NAMES = (
    "commit sha256 md5 checksum etag request_id uuid version integrity ID".split()
)
_KEY_VALUE_SEPARATORS = (' = "', "=", ": ", '": "', " ", " is ", "' => '", " =   ")
_PLAIN_VALUES = "true false null None yes no 0 1 42 8080 3.14 MIT utf-8 Bearer required patience".split()
_SECRET_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/credentials.json",
    "app/settings.py",
)
_NEUTRAL_PATHS = ("", "", "blog", "forum", "src/main.py", "notes.txt")
_BENIGN_PATHS = ("package.lock", "docs/setup.md", "tests/test_login.py")


def generate_starter_findings(spark: SparkSession, n_findings: int = 6000) -> DataFrame:
    """Return synthetic findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Issued tokens and private keys are always labelled as secrets. A random string is a secret if it is
    assigned to a secret-like name, or appears without a name in a config file. Placeholders, identifiers,
    words and numbers are never secrets.
    """

    def rand_int(salt: str, low: int, high: int) -> Column:
        return (pmod(xxhash64(lit(salt), "id"), lit(high - low + 1)) + low).cast("int")

    def choose(salt: str, choices: Sequence[str]) -> Column:
        return split(lit("\t".join(choices)), "\t")[rand_int(salt, 0, len(choices) - 1)]

    def choose_variant(*choices: Column) -> Column:
        return elt(rand_int("variant", 1, len(choices)), *choices)

    def rand_words(separator: str, salt: str) -> Column:
        return concat_ws(
            separator, *(choose(f"{salt} {i}", DICTIONARY_WORDS) for i in range(3))
        )

    hexadecimal = col("hexadecimal")
    base64 = col("base64")
    letters = col("letters")
    base62 = translate(base64, "+/", "")
    credential = choose_variant(
        concat(
            choose("issuer", ISSUER_PREFIXES), left(base62, rand_int("length", 24, 60))
        ),
        concat(lit("AKIA"), upper(left(base62, lit(16)))),
        format_string(
            "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----", base64
        ),
    )
    random_value = choose_variant(
        left(hexadecimal, 8 * rand_int("length", 3, 8)),
        upper(left(hexadecimal, 8 * rand_int("length", 3, 8))),
        left(base62, rand_int("length", 16, 48)),
        left(base64, lit(40)),
        concat(
            left(base62, rand_int("length", 6, 12)),
            choose("symbol", "!#$%&*@"),
            rand_int("digits", 10, 999),
        ),
        concat(left(letters, rand_int("length", 3, 8)), rand_int("digits", 1, 99)),
        concat(
            left(base62, rand_int("length", 2, 5)),
            rand_int("digits", 0, 9),
            choose("symbol", ("", *"!#$%&*@")),
        ),
        concat(
            left(base62, rand_int("length", 3, 9)),
            choose("symbol", ";,:= "),
            right(hexadecimal, lit(6)),
        ),
    )
    benign_value = choose_variant(
        rand_words("_", "value"),
        upper(concat(lit("your_"), rand_words("_", "value"), lit("_here"))),
        concat(
            replace(initcap(rand_words(" ", "value")), lit(" ")),
            rand_int("digits", 1, 2030),
        ),
        concat(
            choose("issuer", ("", *ISSUER_PREFIXES)),
            repeat(choose("filler", "xX0*"), rand_int("length", 8, 40)),
        ),
        format_string("${%s}", rand_words(".", "value")),
        format_string(
            "[%s]", upper(choose("marker", ("secret", "redacted", "password")))
        ),
        concat(rand_words("/", "value"), lit("/"), rand_int("digits", 1, 99_999)),
        left(translate(hexadecimal, "abcdef", ""), rand_int("length", 10, 20)),
        concat(
            left(letters, rand_int("length", 4, 14)),
            initcap(right(letters, rand_int("digits", 4, 12))),
        ),
        choose("plain", _PLAIN_VALUES),
        left(letters, rand_int("length", 1, 12)),
        initcap(rand_words(" ", "value")),
    )

    def rand_context(salt: str) -> Column:
        return when(rand_int(salt, 0, 3) == 0, rand_words(" ", salt)).otherwise(
            left(reverse(letters), lit(9))
        )

    value_type = rand_int("kind", 0, 6)
    name_type = rand_int("naming", 0, 2)
    path = col("path")
    name = when(name_type == 0, choose("name", _SECRET_NAMES)).when(
        name_type == 1, choose("name", _BENIGN_NAMES)
    )
    assignment = coalesce(concat(name, choose("joint", _KEY_VALUE_SEPARATORS)), lit(""))
    has_secret_context = (name_type == 0) | (
        (name_type == 2) & path.isin(*_SECRET_PATHS)
    )
    return materialise(
        spark.range(n_findings, numPartitions=1)
        .withColumn("hexadecimal", sha2(col("id").cast("string"), 512))
        .withColumn("base64", left(F.base64(unhex(hexadecimal)), lit(76)))
        .withColumn("letters", lower(regexp_replace(base64, "[^A-Za-z]", "")))
        .withColumn(
            "path", choose("path", _SECRET_PATHS + _NEUTRAL_PATHS + _BENIGN_PATHS)
        )
        .select(
            when(value_type == 0, credential)
            .when(value_type <= 3, random_value)
            .otherwise(benign_value)
            .alias("value"),
            concat(rand_context("before"), lit(" "), assignment).alias("before"),
            concat(lit(" "), rand_context("after")).alias("after"),
            path,
            ((value_type == 0) | ((value_type <= 3) & has_secret_context)).alias(
                "is_secret"
            ),
        )
    )

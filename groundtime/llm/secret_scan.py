"""Detect and redact credentials, using a random forest to filter out false positives.

Regexes extract candidate secrets. A random forest, trained with MLlib on labelled findings, scores
each candidate by its length, character transitions, dictionary coverage, path and neighbouring
words. The fitted trees are compiled to one SQL expression, so scans use only DataFrame operations.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from groundtime.llm.frames import document_key, materialise, text_or_empty
from groundtime.session import resolve_output_dir
from groundtime.sources.files import read_file, write_new_file

# Token and secret key prefixes of widely used services.
ISSUER_PREFIXES = tuple(
    "AKIA ASIA AIza eyJ ghp_ gho_ github_pat_ glpat- sk_live_ sk- xoxb- xoxp-".split()
)
# Words commonly found in placeholders and identifiers.
DICTIONARY_WORDS = tuple(
    """abc access account admin and api app auth base build cache change client code com config content create data
    default demo dev dummy env environ error example fake field file for from get handler here host html http index
    info input insert item key list local login main manager name net new none null number object org output page pass
    password path placeholder private public read redacted replace request response sample secret server service session
    set settings string test text the this time todo token type update url user value version with word www xxx your
    """.split()
)
_SECRET_KEYWORDS = "auth|authorization|bearer|credentials?|key|passphrase|passwd|password|pwd|secret|token"
_BENIGN_KEYWORDS = "build|checksum|commit|digest|etag|example|hash|id|integrity|md5|revision|sha\\d*|uuid|version"
_SECRET_PATHS = r"\.env|\.pem|conf|credential|deploy|secret|settings"
_BENIGN_PATHS = r"\.lock|\.sum|changelog|docs?/|example|fixture|sample|test"

# No pattern limits candidate length. A match includes the prefix that introduces the value (the ``lead`` field).
_TOKEN = "[A-Za-z0-9_+/-]"
_BASE64 = "[A-Za-z0-9+/=]"
_BREAK = r"(?:\s|\\+[nr])"
_SECRET_NAME = f"(?i:{_SECRET_KEYWORDS})"
_ASSIGNMENT = r"(?>=>|:=|[:=])[ \t]*+"
_NAME_END = r"""["']?\]?[ \t]*+"""
# Whitespace alone can separate a name from its value, unless the value is a plain word or another secret name.
_WHITESPACE_SEPARATOR = rf"[ \t]++(?:is:?[ \t]++)?+(?!\p{{L}}\p{{Ll}}*+[.,;:!?]?(?!\S)|[\w-]*{_SECRET_NAME}\b)"
_SECRET_NAME_PREFIX = (
    rf"{_SECRET_NAME}(?>{_NAME_END}{_ASSIGNMENT}|{_WHITESPACE_SEPARATOR})"
)
_URL_USER = r"://[^\s:/@]*+:"
_VALUE_PREFIX = rf"""\A(?:{_URL_USER}|(?:{_SECRET_NAME_PREFIX}|{_ASSIGNMENT})["']?)"""

# Match a private key through its END line or, if that is missing, through its headers and all base64 lines.
_COMPLETE_KEY_BODY = r"(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----"
_LAST_KEY_LINE = rf"""{_BREAK}++{_BASE64}++(?![^\r\n\\"'])"""
_TRUNCATED_KEY_BODY = rf"(?:{_BREAK}*+(?:{_BASE64}{{16,}}+|(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+))*+(?:{_LAST_KEY_LINE})?"
_PRIVATE_KEY = rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})"
_URL_PASSWORD = rf"""{_URL_USER}[^\s/"']+(?=@)"""
# After a secret name, match up to the closing quote or whitespace. After any other name, stop at the first separator
# so the match does not consume a nested candidate. Neither pattern matches the start of a URL or private key.
_NOT_URL_OR_PEM = r"""(?!["']?(?:\w*+:?//|-----))"""
_FULL_VALUE = (
    r"""(?:"(?:[^"\\\n]++|\\.)++|'(?:[^'\\\n]++|\\.)++|(?![\[{])[^\s"']*[^\s"',;])"""
)
_NAMED_VALUE = f"{_SECRET_NAME_PREFIX}{_NOT_URL_OR_PEM}{_FULL_VALUE}"
_NOT_SECRET_NAME = rf"(?!(?<={_SECRET_NAME}){_NAME_END}[:=])"
_ASSIGNED_VALUE = rf"""{_ASSIGNMENT}{_NOT_URL_OR_PEM}["']?[\p{{Graph}}&&[^"',:;=]]++{_NOT_SECRET_NAME}=*+"""
# Match tokens of 16 or more characters that are not plain words, including any further JWT segments and padding.
_NOT_PLAIN_WORD = rf"(?=A[KS]IA|{_TOKEN}*?(?:[0-9]|[a-z][A-Z]))"
_LONG_TOKEN = rf"(?<!{_TOKEN})(?={_TOKEN}{{16}}){_NOT_PLAIN_WORD}{_TOKEN}++{_NOT_SECRET_NAME}(?:\.{_TOKEN}{{16,}}+){{0,2}}=*+"
# A one- or two-character lookahead avoids trying most of the patterns at most positions.
_KEYWORD_PREFIX_CHARS = [
    "".join(sorted({word[i] for word in _SECRET_KEYWORDS.split("|")})) for i in (0, 1)
]
_KEYWORD_LOOKAHEAD = "(?=%s)" % "".join(
    f"[{letters}{letters.upper()}]" for letters in _KEYWORD_PREFIX_CHARS
)
CANDIDATE_PATTERN = f"(?=[-:=])(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE})|{_KEYWORD_LOOKAHEAD}{_NAMED_VALUE}|{_LONG_TOKEN}"
_CONTEXT_CHARS = 40


def build_candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build the model's feature columns from a candidate value, its surrounding text and its document path."""

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length(value)

    def contains_keyword(
        text: Column, keywords: str, suffix: str = "(?![a-z])"
    ) -> Column:
        return lower(regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")).rlike(
            f"(?<![a-z])(?:api)?(?:{keywords}){suffix}"
        )

    dictionary_pattern = "|".join(sorted(DICTIONARY_WORDS, key=len, reverse=True))
    context = concat_ws(" ", before, after)
    end_pattern = r"(?: is)?[^a-z0-9]*\z"
    is_url_password = before.rlike(rf"{_URL_USER}\z") & after.startswith("@")
    features = {
        "length": length(value),
        "class_changes": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "letter_digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "hex_digits": match_ratio("[0-9A-Fa-f]"),
        "separators": match_ratio(r"[-_./]"),
        "lower_case_words": match_ratio("[a-z ]"),
        "dictionary_coverage": 1
        - length(regexp_replace(lower(value), dictionary_pattern, "")) / length(value),
        "issuer_prefix": value.rlike(rf"\A(?:-----BEGIN|{'|'.join(ISSUER_PREFIXES)})"),
        "quoted": before.rlike("[\"']\\z"),
        "secret_path": lower(path).rlike(_SECRET_PATHS),
        "harmless_path": lower(path).rlike(_BENIGN_PATHS),
        "named_secret": contains_keyword(before, _SECRET_KEYWORDS, end_pattern)
        | is_url_password,
        "named_harmless": contains_keyword(before, _BENIGN_KEYWORDS, end_pattern),
        "secret_word_near": contains_keyword(context, _SECRET_KEYWORDS),
        "harmless_word_near": contains_keyword(context, _BENIGN_KEYWORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner backed by a fitted random forest, stored as SQL that maps the feature struct ``f`` to a probability.

    Null and empty texts have no candidates, text is never truncated, and a null path is treated as empty.
    """

    forest_sql: str
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        *,
        n_trees: int = 20,
        max_depth: int = 8,
        max_findings: int = 100_000,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on findings with ``value``, ``before``, ``after``, ``path`` and the boolean label ``is_secret``.

        Uses a hash-based sample of at most ``max_findings`` rows. Rows without a value or a label are
        dropped; if none remain, the scanner classifies every candidate as a secret.
        """
        spark = findings.sparkSession
        input_cols = ["value", "before", "after", "path"]
        labelled = findings.select(
            *(text_or_empty(name).alias(name) for name in input_cols),
            col("is_secret").cast("double"),
        )
        labelled = labelled.filter("value != '' and is_secret is not null")
        sample = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings)
        features = build_candidate_features(*map(col, input_cols))
        # Coalesce to one partition so the bootstrap samples are reproducible on any cluster.
        sample = materialise(
            sample.withColumns(features).select(*features, "is_secret")
        ).coalesce(1)
        if sample.isEmpty():
            return cls("1D")

        classifier = RandomForestClassifier(
            labelCol="is_secret",
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            maxMemoryInMB=64,
            seed=seed,
        )
        model = classifier.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                sample
            )
        )
        return cls(_forest_to_sql(spark, model, list(features)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its threshold to a new JSON file, so later runs can scan without retraining."""
        write_new_file(spark, path, json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretScanner:
        """Load a saved scanner. Only load trusted files, as they contain SQL that is executed on every scan."""
        return cls(**json.loads(read_file(spark, path)))

    def find(
        self,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        path_col: str | None = None,
    ) -> DataFrame:
        """Return each candidate's ``doc_id``, ``start`` (0-based character offset), ``length``, ``score`` and ``is_secret``.

        Candidate values are omitted so the report does not leak secrets. Null IDs are preserved, and
        duplicate rows are reported once. Other columns are ignored. Empty input returns no rows.
        """
        scanned = self._scan(docs, document_key(id_col, text_col), text_col, path_col)
        exploded = scanned.select(
            "row",
            "path",
            posexplode_outer(arrays_zip("candidates", "scores")).alias("n", "one"),
        )
        position_exprs = (
            "one.candidates.advance",
            "length(one.candidates.value) AS length",
        )
        candidates = exploded.filter("n is not null").selectExpr(
            "row", "path", "n", *position_exprs, "one.scores AS score"
        )
        end_offset = F.sum("advance").over(
            Window.partitionBy("row", "path").orderBy("n")
        )
        return candidates.distinct().select(
            col("row.id").alias("doc_id"),
            (end_offset - col("length")).alias("start"),
            "length",
            "score",
            (col("score") >= self.threshold).alias("is_secret"),
        )

    def redact(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        path_col: str | None = None,
        placeholder: str = "[SECRET]",
    ) -> DataFrame:
        """Replace each secret with ``placeholder``. Preserves all rows and other columns, and requires no shuffle."""

        def redact_candidate(candidate: Column, score: Column) -> Column:
            value = when(score >= self.threshold, placeholder).otherwise(
                candidate["value"]
            )
            return concat(candidate["lead"], value, candidate["following"])

        row = col("row")
        redacted_tail = array_join(
            zip_with("candidates", "scores", redact_candidate), ""
        )
        redacted_text = when(
            size("scores") > 0, concat(col("gaps")[0], redacted_tail)
        ).otherwise(row[text_col])
        scanned = self._scan(docs, struct("*"), text_col, path_col)
        return scanned.select(
            [
                (redacted_text if name == text_col else row[name]).alias(name)
                for name in docs.columns
            ]
        )

    def _scan(
        self, docs: DataFrame, row: Column, text_col: str, path_col: str | None
    ) -> DataFrame:
        """Return ``row`` with the text's ``candidates``, their ``scores`` and the unmatched text around them (``gaps``)."""
        path = text_or_empty(path_col) if path_col else lit("")
        texts = docs.select(
            row.alias("row"), text_or_empty(text_col).alias("text"), path.alias("path")
        )
        gaps = col("gaps")

        def build_candidate(match: Column, index: Column) -> Column:
            prefix = regexp_extract(match, _VALUE_PREFIX, 0)
            preceding_text = concat_ws(
                "", get(gaps, index - 1), get("matches", index - 1), gaps[index]
            )
            return struct(
                prefix.alias("lead"),
                substr(match, length(prefix) + 1).alias("value"),
                concat(F.right(preceding_text, lit(_CONTEXT_CHARS)), prefix).alias(
                    "before"
                ),
                gaps[index + 1].alias("following"),
                (length(gaps[index]) + length(match)).alias("advance"),
            )

        def build_feature_struct(candidate: Column) -> Column:
            after = F.left(candidate["following"], lit(_CONTEXT_CHARS))
            features = build_candidate_features(
                candidate["value"], candidate["before"], after, col("path")
            )
            return struct(*(feature.alias(name) for name, feature in features.items()))

        return (
            texts.withColumn(
                "matches", regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
            )
            .withColumn(
                "gaps", when(size("matches") > 0, split("text", CANDIDATE_PATTERN))
            )
            .withColumn("candidates", transform("matches", build_candidate))
            .withColumn("features", transform("candidates", build_feature_struct))
            .withColumn("scores", expr(f"transform(features, f -> {self.forest_sql})"))
        )


def _forest_to_sql(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    feature_names: list[str],
) -> str:
    """Compile the forest to SQL. The model is saved and read back because PySpark does not expose its tree nodes."""
    model.save(model_dir := resolve_output_dir(spark))
    trees: dict[int, dict[int, Row]] = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree_id][node.id] = node
    return f"({' + '.join(_tree_to_sql(trees[tree_id], 0, feature_names) for tree_id in sorted(trees))}) / {len(trees)}"


def _tree_to_sql(nodes: dict[int, Row], node_id: int, feature_names: list[str]) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)!r}D"
    left, right = (
        _tree_to_sql(nodes, child_id, feature_names)
        for child_id in (node.leftChild, node.rightChild)
    )
    return f"if(f.{feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D, {left}, {right})"

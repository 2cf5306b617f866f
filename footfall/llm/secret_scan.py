"""Detect and mask credentials using only built-in DataFrame functions.

A high-recall regex extracts candidates: assigned values and long tokens that mix character classes. Most are
false positives such as checksums, ids, numbers and placeholders. A random forest trained on labelled findings
classifies them by length, character transitions, dictionary coverage, path and surrounding words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    inline,
    left,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    sign,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.llm.columns import unique_column_name, sanitize_text
from footfall.llm.random_forest import Forest, train_forest
from footfall.llm.sampling import sample_per_class

MASK = "[SECRET]"

_ASSIGNED_VALUE = r"""(?<=[=:] {0,2}["']?)(?!//)[\w+/!#$%*@^~.-]{7,}[\w+/!#$%*]"""
_MIXED_TOKEN = r"(?=[\w+/-]{12})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|[A-Z]{16}))[\w+/-]++"
_CANDIDATE = rf"(?<![\w+/-])(?=[!-~]{{8}})(?:{_ASSIGNED_VALUE}|{_MIXED_TOKEN})(?:={{1,2}}(?![\w=\"']))?"

# Context keywords that indicate a secret, a harmless token or a placeholder.
_SECRET_WORDS = "api auth bearer credential key pass pwd secret token"
_HARMLESS_WORDS = "build checksum commit digest etag hash id integrity md5 order revision sha trace uuid version"
_PLACEHOLDER_WORDS = "change dummy example fake here insert placeholder redacted replace sample test todo your"
# Path keywords that indicate live configuration, or sample and generated files.
_CONFIG_PATH_WORDS = (
    "conf credential deploy env ini prod properties secret settings yaml yml"
)
_SAMPLE_PATH_WORDS = "doc example fixture lock mock readme sample test vendor"

_CONTEXT_CHARS = 40
_WORD_LENGTHS = range(3, 13)
_LEVELS = 16


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: tuple[str, ...]


def find_common_words(docs: DataFrame, count: int = 2_000) -> list[str]:
    """Build a dictionary of the ``count`` alphabetic words with the highest document frequency in ``docs(text)``."""
    words = array_distinct(split(lower(sanitize_text()), " "))
    word_counts = (
        docs.select(explode(words).alias("word"))
        .where(octet_length("word").between(_WORD_LENGTHS[0], _WORD_LENGTHS[-1]))
        .groupBy("word")
        .count()
        .where(col("word").rlike(r"\A[a-z]+\z"))
        .orderBy(desc("count"), "word")
    )
    return [row.word for row in word_counts.limit(count).collect()]


def extract_candidate_findings(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate to label: ``doc_id``, ``start``, ``value``, ``before``, ``after`` and ``path``."""
    split_docs = docs.select(
        "doc_id",
        _path(docs, path_col).alias("path"),
        _split_on_candidates().alias("pieces"),
    )
    return split_docs.select(
        "doc_id", inline(_candidates_with_context(col("pieces"))), "path"
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_rows_per_class: int = 4_000,
    **forest_options,
) -> SecretModel:
    """Train the random forest on a size-limited sample of ``findings(value, before, after, path, is_secret)``.

    Duplicates and findings without a value or label are dropped. ``forest_options`` are passed to
    ``train_forest``. A model trained on no data classifies every candidate as a secret.
    """
    dictionary = tuple(
        sorted(
            {
                *dictionary,
                *f"{_SECRET_WORDS} {_HARMLESS_WORDS} {_PLACEHOLDER_WORDS}".split(),
            }
        )
    )
    labelled = findings.where(F.length("value") > 0).select(
        struct(
            "value",
            sanitize_text("before").alias("before"),
            sanitize_text("after").alias("after"),
        ).alias("candidate"),
        sanitize_text("path").alias("path"),
        col("is_secret").cast("int").alias("label"),
    )
    sample = sample_per_class(
        labelled, "label", struct("candidate", "path"), max_rows_per_class
    )
    examples = sample.withColumn(
        "features", _extract_features(col("candidate"), col("path"), dictionary)
    )
    return SecretModel(train_forest(examples, **forest_options), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each ``text`` in full and add ``n_candidates``, ``secrets`` and ``masked_text``, without a shuffle.

    ``secrets`` lists the ``start`` (zero-based character offset), ``length`` and ``score`` of each candidate that
    scores at least ``threshold``. ``masked_text`` replaces those candidates with ``[SECRET]``. ``path_col`` names
    the column holding each text's source path.

    A null text has no candidates and stays null, and a null or missing path is treated as empty. Rows are processed
    independently, so null ids and duplicate rows need no special handling. Empty input returns no rows. Other
    columns are preserved unless their names collide with the output columns.
    """
    segments_col = unique_column_name(docs, "_pieces")
    findings_col = unique_column_name(docs, "_findings")

    def add_features(candidate: Column) -> Column:
        return candidate.withField(
            "features",
            _extract_features(candidate, _path(docs, path_col), model.dictionary),
        )

    def score_candidate(candidate: Column) -> Column:
        score = model.forest.probability(candidate["features"])
        return struct(
            candidate["start"].alias("start"),
            F.length(candidate["value"]).alias("length"),
            score.alias("score"),
        )

    def mask_if_secret(value: Column, finding: Column) -> Column:
        return when(finding["score"] >= threshold, MASK).otherwise(value)

    masked_values = zip_with(col(segments_col)["values"], findings_col, mask_if_secret)
    masked_text = concat_ws(
        "",
        zip_with(
            col(segments_col)["gaps"],
            masked_values,
            lambda gap, value: concat_ws("", gap, value),
        ),
    )
    return (
        docs.withColumn(segments_col, _split_on_candidates())
        .withColumn(
            findings_col,
            transform(
                transform(_candidates_with_context(col(segments_col)), add_features),
                score_candidate,
            ),
        )
        .withColumns(
            {
                "n_candidates": F.size(findings_col),
                "secrets": F.filter(
                    findings_col, lambda finding: finding["score"] >= threshold
                ),
                "masked_text": when(F.size(findings_col) > 0, masked_text).otherwise(
                    col("text")
                ),
            }
        )
        .drop(segments_col, findings_col)
    )


def _path(docs: DataFrame, path_col: str) -> Column:
    return sanitize_text(path_col) if path_col in docs.columns else lit("")


def _split_on_candidates() -> Column:
    """Split a text into candidate ``values`` and, if there are any, the ``gaps`` around them.

    The struct is produced by exploding a single-element array, which stops the optimizer from re-evaluating
    the regex for every field reference.
    """
    values = array(regexp_extract_all(sanitize_text(), lit(_CANDIDATE), 0))

    def with_gaps(matches: Column) -> Column:
        gaps = when(F.size(matches) > 0, split(sanitize_text(), _CANDIDATE))
        return struct(matches.alias("values"), gaps.alias("gaps"))

    return explode_outer(transform(values, with_gaps))


def _candidates_with_context(segments: Column) -> Column:
    """Return each candidate's ``start``, ``value``, and context ``before`` and ``after`` (up to the next candidate)."""
    values = segments["values"]
    gaps = segments["gaps"]
    ends = _running_sums(
        transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
        F.size(values),
    )
    return transform(
        ends,
        lambda end, i: struct(
            (end - F.length(values[i])).alias("start"),
            values[i].alias("value"),
            right(
                concat_ws("", get(values, i - 1), gaps[i]), lit(_CONTEXT_CHARS)
            ).alias("before"),
            left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
        ),
    )


def _running_sums(numbers: Column, size: Column) -> Column:
    """Compute an array's prefix sums by stride doubling; appending one sum at a time would be quadratic."""
    strides = transform(
        sequence(lit(0), floor(log2(size + 1))),
        lambda power: F.pow(2, power).cast("int"),
    )
    return aggregate(
        strides,
        numbers.cast("array<int>"),
        lambda sums, stride: transform(
            sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0))
        ),
    )


def _extract_features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Build a candidate's feature vector as an array of small integers."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    length = F.length(value)

    def quantize_ratio(count: Column) -> Column:
        return ceil(_LEVELS * count / length)

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"(?i)(?:{_to_regex_alternation(keywords)})[a-z0-9]{{0,5}}[^a-z0-9]{{1,5}}\z"
        )

    features = (
        F.round(4 * log2(length)),
        # Ratios of character class transitions, of each character class, and of repeated characters.
        quantize_ratio(
            regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) - 1
        ),
        *[
            quantize_ratio(regexp_count(value, lit(pattern)))
            for pattern in ("[0-9]", "[A-Z]", "[^a-zA-Z0-9]", r"(.)(?=\1)")
        ],
        quantize_ratio(_count_dictionary_chars(value, dictionary)),
        *[
            path.rlike(rf"(?i)(?<![a-z])(?:{_to_regex_alternation(keywords)})")
            for keywords in (_CONFIG_PATH_WORDS, _SAMPLE_PATH_WORDS)
        ],
        is_preceded_by(_SECRET_WORDS),
        is_preceded_by(_HARMLESS_WORDS),
        before.rlike(r"""[=:] {0,2}["']?\z"""),
        concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![a-z.])(?:{_to_regex_alternation(_PLACEHOLDER_WORDS)})(?![a-z])"
        ),
    )
    return array(*[feature.cast("int") for feature in features])


def _count_dictionary_chars(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters covered by dictionary words, using greedy longest match from left to right."""
    lookaheads = regexp_extract_all(
        lower(value), lit(f"(?s)(?=(.{{1,{_WORD_LENGTHS[-1]}}}))."), 1
    )
    word_lengths = sequence(lit(_WORD_LENGTHS[0]), lit(_WORD_LENGTHS[-1]))

    def update_state(state: Column, lookahead: Column) -> Column:
        match_lengths = F.filter(
            word_lengths,
            lambda n: (n <= F.length(lookahead)) & left(lookahead, n).isin(*dictionary),
        )
        remaining = when(state["left"] > 1, state["left"] - 1).otherwise(
            coalesce(array_max(match_lengths), lit(0))
        )
        return struct(
            remaining.alias("left"),
            (state["covered"] + sign(state["left"]).cast("int")).alias("covered"),
        )

    initial_state = struct(lit(0).alias("left"), lit(0).alias("covered"))
    return aggregate(
        lookaheads,
        initial_state,
        update_state,
        lambda state: state["covered"] + state["left"],
    )


def _to_regex_alternation(words: str) -> str:
    return words.replace(" ", "|")

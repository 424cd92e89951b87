"""Secret detection, using regex rules for known formats and character models for other random-looking strings.

Scanning requires no shuffle. The models (see :mod:`markov`) are trained on labelled strings, which
:func:`build_training_strings` derives from an unlabelled corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starfit.llm.arrays import (
    iter_text_slices,
    with_memory_release,
    configure_arrow_batch_size,
)
from starfit.llm.corpus import ticket, valid_utf8_text
from starfit.llm.markov import CharacterModels
from starfit.runtime import materialize, union_all


class Rule(NamedTuple):
    """A regex rule that detects one kind of secret.

    The secret is capture ``group`` of each leftmost, non-overlapping match, provided it has at least
    ``min_length`` characters. The span covers the group, or the whole match if ``spans_match`` is set.
    The pattern must behave identically in Python, Java and RE2.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, group=2, min_length=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Masking replaces only the value of an assignment, whereas reports span the whole match, including the keyword.
REPORTING_RULES = tuple(rule._replace(spans_match=True) for rule in RULES)

# Candidate strings for the models to score. Ordinary words around a key, as in a path, can dilute its score,
# so the long parts of a candidate are also scored separately.
CANDIDATE_RULE = Rule("random", r"[A-Za-z0-9+/_-]{16,}")
CANDIDATE_PART_PATTERNS = (
    re.compile(r"[A-Za-z0-9+_-]{16,}"),
    re.compile(r"[A-Za-z0-9+]{16,}"),
)
MIN_LOG_RATIO = 12.0

MAX_TRAINING_BYTES = 2**22

# Matches a few plain words in prose or an identifier. Substrings of random strings almost never match.
PHRASE_PATTERN = r"(?<![A-Za-z0-9+/])[A-Za-z][a-z]+(?:[ _-][A-Za-z][a-z]+|[A-Z][a-z]{2,}){1,3}(?![A-Za-z0-9+/])"

# SQL expressions that format a ``phrase``, optionally with a decimal ``number``, in common identifier styles.
ORDINARY_STYLES = (
    "replace(phrase, ' ', '')",
    "replace(initcap(phrase), ' ', '')",
    "concat(lower(left(phrase, 1)), substring(replace(initcap(phrase), ' ', ''), 2))",
    "concat(replace(initcap(phrase), ' ', ''), right(number, 2))",
    "replace(phrase, ' ', '_')",
    "replace(phrase, ' ', '-')",
    "replace(phrase, ' ', '/')",
    "upper(replace(phrase, ' ', '_'))",
    "concat_ws('_', replace(initcap(phrase), ' ', '_'), right(number, 8))",
    "concat_ws('-', right(number, 4), substring(number, 3, 2), substring(number, 5, 4), replace(phrase, ' ', '-'))",
    "concat_ws('/', replace(phrase, ' ', '-'), right(number, 4), substring(number, 3, 2), replace(phrase, ' ', '_'))",
)

# SQL expressions that format the random bits of a hexadecimal ``digest`` in common key encodings.
RANDOM_STYLES = (
    "left(digest, 32)",
    "upper(left(digest, 32))",
    "concat(conv(left(digest, 15), 16, 36), conv(right(digest, 15), 16, 36))",
    "lower(concat(conv(left(digest, 15), 16, 36), conv(right(digest, 15), 16, 36)))",
    "base64(unhex(left(digest, 60)))",
    "translate(base64(unhex(left(digest, 60))), '+/', '-_')",
    "translate(base64(unhex(left(digest, 60))), '+/', '')",
)

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "log_ratio": pa.float64(),
    }
)

Match = tuple[int, int, int, str]  # row, start, end, string


def find_secrets(
    docs: DataFrame,
    models: CharacterModels,
    rules: Sequence[Rule] = RULES,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind, start, end, log_ratio`` spans detected in ``text``.

    Offsets are in code points and ``end`` is exclusive. Rule matches are always kept, regardless of
    ratio or overlap. The models add spans of kind ``random``: candidates, or their parts between slashes,
    dashes and underscores, that score at least ``min_log_ratio`` and are not contained in another span.
    Spans are sorted by start, with ties broken by rule order.

    Each row is scanned in full and independently, including duplicates. A null or empty text has no
    spans, and invalid UTF-8 bytes are treated as U+FFFD. An existing ``secrets`` column is replaced and
    other columns pass through. Empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(pa.list_(SPAN_TYPE)))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in with_memory_release(batches):
            for row_slice in iter_text_slices(texts):
                yield pa.array(
                    _scan(texts[row_slice], models, rules, min_log_ratio),
                    pa.list_(SPAN_TYPE),
                )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each reference to the result.
    return docs.withColumn("secrets", scan.asNondeterministic()(valid_utf8_text()))


def mask_secrets(mask: str = "[SECRET]") -> Column:
    """Return ``text`` with each ``secrets`` span from :func:`find_secrets` replaced by ``mask``.

    Overlapping or adjacent spans are merged into one mask. Null texts and texts without spans are unchanged.
    """

    @F.arrow_udf("string")
    def apply_mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text.as_py(), row_spans.as_py(), mask)
                for text, row_spans in zip(texts, spans)
            ],
            pa.string(),
        )

    # Only texts that contain secrets are sent to Python.
    has_secrets = F.size("secrets") > 0
    return F.coalesce(
        apply_mask(F.when(has_secrets, valid_utf8_text()), "secrets"), "text"
    )


def build_training_strings(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> DataFrame:
    """Build ``text, is_random`` training data from a deterministic sample of about ``max_training_bytes`` of text.

    Each distinct phrase in the sample yields an ordinary string (the phrase in a common identifier
    style) and a random one (its digest in a common key encoding). Rule matches are also labelled as
    random. Null texts are ignored and duplicates count once.
    """
    texts = docs.select(valid_utf8_text().alias("text"))
    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    sample = materialize(
        texts.where(ticket("text") * n_bytes < max_training_bytes).distinct()
    )

    def extract_matches(pattern: str, group: int) -> DataFrame:
        return sample.select(
            F.explode(F.regexp_extract_all("text", F.lit(pattern), group)).alias("text")
        ).distinct()

    def pick_style_sql(styles: Sequence[str]) -> str:
        return (
            f"elt(int(pmod(xxhash64(digest), {len(styles)})) + 1, {', '.join(styles)})"
        )

    phrases = extract_matches(PHRASE_PATTERN, 0).selectExpr(
        "text AS phrase", "sha2(text, 256) AS digest", "string(crc32(text)) AS number"
    )
    examples_sql = f"stack(2, {pick_style_sql(ORDINARY_STYLES)}, false, {pick_style_sql(RANDOM_STYLES)}, true) AS (text, is_random)"
    rule_matches = [
        extract_matches(rule.pattern, rule.group).where(
            F.length("text") >= rule.min_length
        )
        for rule in rules
    ]
    return union_all(
        [
            phrases.selectExpr(examples_sql),
            *(df.withColumn("is_random", F.lit(True)) for df in rule_matches),
        ]
    )


def _mask_spans(text: str | None, spans: list[dict], mask: str) -> str | None:
    if text is None:
        return None
    unmasked_parts, cursor = [], 0
    for span in spans:
        if not unmasked_parts or span["start"] > cursor:
            unmasked_parts.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return mask.join([*unmasked_parts, text[cursor:]])


def _scan(
    texts: pa.Array,
    models: CharacterModels,
    rules: Sequence[Rule],
    min_log_ratio: float,
) -> list[list[tuple]]:
    all_rules = [*rules, CANDIDATE_RULE]
    by_rule = [
        *(_find_matches(texts, rule) for rule in rules),
        _expand_candidates(_find_matches(texts, CANDIDATE_RULE)),
    ]
    all_matches = [
        (row, start, rule_idx, end, text)
        for rule_idx, matches in enumerate(by_rule)
        for row, start, end, text in matches
    ]
    all_matches.sort(key=lambda match: match[:3])
    ratios = models.log_ratios(
        pa.array([match[-1] for match in all_matches], pa.string())
    ).tolist()
    spans = [[] for _ in range(len(texts))]
    max_end = [0] * len(texts)
    for (row, start, rule_idx, end, _), ratio in zip(all_matches, ratios):
        if rule_idx < len(rules) or (ratio >= min_log_ratio and end > max_end[row]):
            spans[row].append((all_rules[rule_idx].kind, start, end, ratio))
            max_end[row] = max(max_end[row], end)
    return spans


def _expand_candidates(candidates: Iterator[Match]) -> Iterator[Match]:
    """Yield each candidate followed by its parts. Of two parts with the same start, the longer comes first."""
    for row, start, _, candidate in candidates:
        parts = (
            part.span()
            for pattern in CANDIDATE_PART_PATTERNS
            for part in pattern.finditer(candidate)
        )
        for part_start, part_end in dict.fromkeys([(0, len(candidate)), *parts]):
            yield row, start + part_start, start + part_end, candidate[
                part_start:part_end
            ]


def _find_matches(texts: pa.Array, rule: Rule) -> Iterator[Match]:
    """Yield the matches of one rule, using Arrow's regex engine to prefilter the texts."""
    pattern = re.compile(rule.pattern, re.ASCII)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, rule.pattern)
    ).to_pylist():
        for match in pattern.finditer(texts[row].as_py()):
            if len(secret := match[rule.group] or "") >= rule.min_length:
                yield row, *match.span(0 if rule.spans_match else rule.group), secret

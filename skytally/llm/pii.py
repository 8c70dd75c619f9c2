"""PII detection and redaction using regex matching, validation and context keyword scoring.

Everything runs as one SQL expression per row, so there is no shuffle and no Python UDF. The
patterns are written so that Java's regex engine neither recurses nor rescans on long runs of
letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import with_struct_fields

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.25
# Keywords that make a nearby match less likely to be real PII.
_NEGATIVE_CONTEXT_PATTERN = (
    "example|sample|dummy|test|version|invoice|order|serial|isbn"
)
_SCAN_BLOCK_SIZE = 128

_DIGITS_SQL = "regexp_replace(hit, '[^0-9]', '')"
_IS_IP_ADDRESS = "forall(split(hit, '[.]'), part -> try_cast(part AS INT) <= 255)"
_IS_PHONE = f"length({_DIGITS_SQL}) IN (10, 11, 12, 13, 14, 15)"
# Luhn checksum: after doubling every second digit from the right, the digit sum is divisible by 10.
_IS_CARD = f"""length({_DIGITS_SQL}) IN (14, 15, 16, 17, 18, 19) AND aggregate(
    transform(split(reverse({_DIGITS_SQL}), ''), (digit, place) -> int(digit) * (place % 2 + 1)),
    0, (total, product) -> total + product - IF(product > 9, 9, 0)) % 10 = 0"""
# Mod 97-10: move the first four characters to the end and map A-Z to 10-35; the remainder must be 1.
_IS_IBAN = """length(replace(hit, ' ')) >= 15 AND aggregate(
    transform(split(replace(substr(hit, 5) || left(hit, 4), ' '), ''), c -> int(conv(c, 36, 10))),
    0, (remainder, value) -> (remainder * IF(value > 9, 100, 10) + value) % 97) = 1"""
# A valid SSN never has area number 000, 666 or 9xx, group number 00, or serial number 0000.
_IS_VALID_SSN = "hit NOT RLIKE '^(000|666|9)|-00-|-0000$'"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``pattern`` finds the leftmost non-overlapping matches. ``confirm`` is a SQL predicate that
    validates each match, bound as ``hit``; matches that fail are dropped without a retry. ``score``
    is boosted when a ``context`` keyword is nearby. Texts without the ``needs`` character are
    skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: str = "true"
    needs: str = ""


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        context="e-?mail|mailto|contact|write",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.75,
        context="ip|address|host|server|client",
        confirm=_IS_IP_ADDRESS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        score=0.8,
        context="card|credit|debit|visa|mastercard|amex|payment",
        confirm=_IS_CARD,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.75,
        context="phone|telephone|tel|mobile|cell|call|fax",
        confirm=_IS_PHONE,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
        score=0.85,
        context="iban|bank|account|transfer|konto|compte|cuenta",
        confirm=_IS_IBAN,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.35,
        context="ssn|social security|taxpayer",
        confirm=_IS_VALID_SSN,
        needs="-",
    ),
    Recognizer(
        "landline",
        r"(?=[(2-9])(?<![\w+-])(?<![0-9]\x20)"
        r"(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        score=0.35,
        context="phone|telephone|tel|call|fax",
        needs="-",
    ),
)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(expr: str, /, **bindings: str) -> str:
    """Build SQL for ``expr`` with ``bindings`` in scope, each evaluated once and in order."""
    for name, value in reversed(bindings.items()):
        expr = f"transform(array({value}), {name} -> {expr})[0]"
    return expr


def _prefix_scan_sql(values: str, combine: Callable[[str, str], str]) -> str:
    """Build SQL for the running sums or maxima of non-negative integers, with a leading 0.

    Appending to an array copies it, so the values are scanned in blocks rather than in one pass.
    """

    def scan(items: str, initial: str) -> str:
        next_value = combine("element_at(done, -1)", "item")
        return f"aggregate({items}, array({initial}), (done, item) -> done || array({next_value}))"

    size = _SCAN_BLOCK_SIZE
    block_totals = f"transform(blocks, block -> aggregate(block, 0, (a, b) -> {combine('a', 'b')}))"
    scanned = f"transform(blocks, (block, n) -> slice({scan('block', 'starts[n]')}, 2, {size}))"
    return _let(
        f"array(0) || flatten({scanned})",
        items=values,
        blocks=f"transform(sequence(1, size(items) + 1, {size}), n -> slice(items, n, {size}))",
        starts=scan(block_totals, "0"),
    )


def _score(recognizer: Recognizer, before: str, after: str) -> str:
    def has_keyword(keywords: str) -> str:
        pattern = _quote_sql_string(rf"(?i)\b(?:{keywords})\b")
        return f"int(near RLIKE {pattern})"

    adjustment = f"{_CONTEXT_WEIGHT} * ({has_keyword(recognizer.context)} - {has_keyword(_NEGATIVE_CONTEXT_PATTERN)})"
    context = (
        f"right({before}, {_CONTEXT_CHARS}) || ' ' || left({after}, {_CONTEXT_CHARS})"
    )
    return _let(f"double(least({recognizer.score} + {adjustment}, 1))", near=context)


def _recognizer_spans_sql(recognizer: Recognizer, priority: int) -> str:
    """Build SQL for one recognizer's spans in ``body``.

    Offsets and context are derived from the text between matches.
    """
    pattern = _quote_sql_string(recognizer.pattern)
    span = (
        f"struct(ends[i + 1] - length(hit) AS start, {priority} AS priority, ends[i + 1] AS end,"
        f" {_quote_sql_string(recognizer.kind)} AS kind,"
        f" {_score(recognizer, 'gaps[i]', 'gaps[i + 1]')} AS score)"
    )
    validated_spans = _let(
        f"transform(hits, (hit, i) -> IF({recognizer.confirm}, {span}, NULL))",
        gaps=f"split(body, {pattern})",
        ends=_prefix_scan_sql(
            "transform(hits, (h, i) -> length(gaps[i]) + length(h))", "{} + {}".format
        ),
    )
    matches = f"regexp_extract_all(body, {pattern}, 0)"
    guarded_matches = (
        f"IF(contains(body, {_quote_sql_string(recognizer.needs)}), {matches}, array())"
    )
    return _let(f"IF(size(hits) > 0, {validated_spans}, array())", hits=guarded_matches)


def _pii_spans_sql(recognizers: Sequence[Recognizer], min_score: float) -> str:
    span_arrays = ", ".join(
        _recognizer_spans_sql(recognizer, priority)
        for priority, recognizer in enumerate(recognizers)
    )
    filtered_spans = f"filter(concat({span_arrays}), s -> s.score >= {min_score})"
    output_struct = (
        "struct(s.kind AS kind, s.start AS start, s.end AS end, s.score AS score)"
    )
    return f"transform(sort_array({filtered_spans}), s -> {output_struct})"


def _redacted_text_sql() -> str:
    """Build SQL that replaces the ``spans`` in ``body`` with tags.

    UTF-32 is fixed-width, so extracting a substring does not scan the preceding text.
    """
    gap = "substr(wide, 4 * covered[i] + 1, 4 * (s.start - covered[i]))"
    gap_with_tag = (
        f"decode(X'0000FEFF' || {gap}, 'UTF-32') || '<' || upper(s.kind) || '>'"
    )
    parts = (
        f"transform(spans, (s, i) -> IF(s.start >= covered[i], {gap_with_tag}, NULL))"
    )
    return _let(
        f"array_join({parts}, '') || substr(body, element_at(covered, -1) + 1)",
        wide="encode(body, 'UTF-32')",
        covered=_prefix_scan_sql("spans.end", "greatest({}, {})".format),
    )


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the kind, start, end and score of each match scoring at least ``min_score``.

    Offsets are zero-based code point positions, and ends are exclusive. Spans are sorted by start,
    then by the order of ``recognizers``; spans of different types may overlap. At the default
    threshold, social security and landline numbers require a context keyword, and all other types
    are always reported. Null or empty text has no spans. Rows are processed independently,
    regardless of id.

    Texts are never truncated, and empty input returns an empty result. Other columns pass through,
    except that an existing ``spans`` column is replaced.
    """
    spans = _let(_pii_spans_sql(recognizers, min_score), body="coalesce(text, '')")
    return with_struct_fields(docs, F.expr(f"struct({spans} AS spans)"))


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace the spans that :func:`detect_pii` finds in ``text`` with tags such as ``<EMAIL>``.

    Overlapping spans are merged into one tag, using the first span's type. Null text stays null.
    """
    text = _let(
        f"IF(size(spans) > 0, {_redacted_text_sql()}, text)",
        body="make_valid_utf8(coalesce(text, ''))",
        spans=_pii_spans_sql(recognizers, min_score),
    )
    return with_struct_fields(docs, F.expr(f"struct({text} AS text)"))

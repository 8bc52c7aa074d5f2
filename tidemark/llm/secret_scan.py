"""Find credentials in text by pattern and by the entropy of random-looking strings.

Patterns find assigned passwords, access keys and long hexadecimal strings.
Beyond them, every long run of characters of one class is a candidate.  A window
slides over it, and the Shannon entropy of the window's characters follows from
the count of the character that enters and of the one that leaves.  Stretches
whose windows are as mixed as random keys are reported, without the parts that
an allow list names as harmless.

All work is done by Spark's own functions.  Positions are code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "hex_entropy", "key_entropy"]
BASE_KINDS = KINDS[:3]

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_CHARS = 6
#: An access key has 20 characters or more, a hexadecimal string 24 or more.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Matches placed together.
BLOCK = 300

WINDOW = 20
#: Character classes: kind, characters, candidate pattern, least entropy of a window in bits.
CLASSES = [
    ("hex_entropy", "0123456789abcdefABCDEF", r"(?<![A-Za-z0-9])[0-9a-fA-F]{20,}(?![A-Za-z0-9])", 3.0),
    ("key_entropy", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-",
     r"[A-Za-z0-9+/_=-]{20,}", 3.7),
]
#: Harmless strings: words and slugs without digits, UUIDs, and placeholders.
ALLOWED = [r"^[A-Za-z/_=+-]*$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"(?i)example|placeholder|0123456789|abcdefghij|x{8}"]

_SPAN = "struct<start:int,kind:int,end:int>"
_FOUND = "array<struct<start:int,end:int,value:string>>"
_NONE = f"array<{_SPAN}>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order: start, end and the matched string.

    Spark copies what a fold has gathered at every step.  So matches are placed in
    blocks, each from its own start, and then moved to where their block starts.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.coalesce(F.lit(None).cast(_FOUND), F.array().cast(_FOUND))

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.when(pair["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found")))

    def placed(block: Column) -> Column:
        return F.aggregate(block, F.struct(F.lit(0).alias("at"), none.alias("found")), place)

    def moved(block: Column, start: Column) -> Column:
        return F.transform(block["found"], lambda m: F.struct(
            (start + m["start"]).alias("start"), (start + m["end"]).alias("end"), m["value"].alias("value")))

    def joined(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)),
                             lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + block["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), moved))

    # An array of one element gives its value a name, so that it is computed once.
    blocks = F.element_at(F.transform(F.array(pairs), lambda all_: F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda i: placed(F.slice(all_, i, F.lit(BLOCK))))), 1)
    return F.element_at(F.transform(F.array(blocks), joined), 1)


def _span(match: Column, kind: str) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                    match["end"].alias("end"))


def _pattern_spans(text: Column, kind: str, pattern: str) -> Column:
    spans = F.transform(_matches(text, pattern), lambda m: _span(m, kind))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_NONE))


def _assign_spans(text: Column) -> Column:
    """Assignments are matched first and dropped afterwards if their value is short."""
    long_value = F.filter(_matches(text, ASSIGN), lambda m: F.length(
        F.regexp_extract(m["value"], ASSIGN, 2)) >= ASSIGNED_CHARS)
    spans = F.transform(long_value, lambda m: _span(m, "assign"))
    return F.when(text.rlike(ASSIGN), spans).otherwise(F.array().cast(_NONE))


def _plogp(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(0.0)


def _mixed_stretch(value: Column, alphabet: str, least_bits: float) -> Column:
    """First and last position covered by windows of at least this entropy, or nulls."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    # Each step brings the character that enters the window and the one that leaves it, or 0.
    steps = F.arrays_zip(codes.alias("new"),
                         F.concat(F.array_repeat(F.lit(0), WINDOW), codes).alias("old"))

    def slide(state: Column, step: Column) -> Column:
        counts, new, old = state["counts"], step["new"], step["old"]
        leaving = F.when(old > 0, F.element_at(counts, F.greatest(old, F.lit(1)))).otherwise(0)
        entering = F.element_at(counts, new) - F.when(old == new, 1).otherwise(0)
        total = (state["total"] - _plogp(leaving) + _plogp(leaving - 1)
                 + _plogp(entering + 1) - _plogp(entering))
        moved = F.transform(counts, lambda n, i: n + F.when(i + 1 == new, 1).otherwise(0)
                            - F.when(i + 1 == old, 1).otherwise(0))
        return F.when(new.isNull(), state).otherwise(F.struct(
            moved.alias("counts"), total.alias("total"), (state["at"] + 1).alias("at"),
            state["first"].alias("first"), state["last"].alias("last")))

    def note(state: Column) -> Column:
        # The entropy of a full window is log2(WINDOW) - total / WINDOW.
        mixed = (state["at"] >= WINDOW) & (state["total"] <= WINDOW * (math.log2(WINDOW) - least_bits) + 1e-9)
        return F.struct(state["counts"].alias("counts"), state["total"].alias("total"), state["at"].alias("at"),
                        F.when(mixed, F.coalesce(state["first"], state["at"] - WINDOW))
                        .otherwise(state["first"]).alias("first"),
                        F.when(mixed, state["at"]).otherwise(state["last"]).alias("last"))

    nothing = F.lit(None).cast("int")
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("at"), nothing.alias("first"), nothing.alias("last"))
    # Every step slides first and is then noted by the next one, so each value is computed once.
    return F.aggregate(steps, start, lambda state, step: slide(note(state), step), note)


def _not_harmless(match: Column, harmless: str) -> Column:
    """What is left of a match without its harmless parts: start and value of each piece.

    Separators bound the parts, so a key next to a harmless word is left.
    """
    value = match["value"]
    part = rf"[/_=+-]?(?<![A-Za-z0-9])[A-Za-z0-9]*?(?:{harmless})[A-Za-z0-9]*[/_=+-]?"
    cuts = _matches(value, part)
    starts = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda c: c["end"]))
    ends = F.concat(F.transform(cuts, lambda c: c["start"]), F.array(F.length(value)))
    pieces = F.zip_with(starts, ends, lambda start, end: F.struct(
        (match["start"] + start).alias("start"), F.substring(value, start + 1, end - start).alias("value")))
    left = F.filter(pieces, lambda p: (F.length(p["value"]) >= WINDOW) & ~p["value"].rlike(harmless))
    whole = F.array(F.struct(match["start"].alias("start"), value.alias("value")))
    return F.when(value.rlike(harmless), left).otherwise(whole)


def _entropy_spans(text: Column, kind: str, alphabet: str, pattern: str, least_bits: float,
                   allowed: list[str]) -> Column:
    harmless = "|".join(f"(?:{a})" for a in allowed) or "(?!)"
    candidates = F.flatten(F.transform(_matches(text, pattern), lambda m: _not_harmless(m, harmless)))
    found = F.transform(candidates, lambda m: F.struct(
        m["start"].alias("at"), _mixed_stretch(m["value"], alphabet, least_bits).alias("window")))
    mixed = F.filter(found, lambda f: f["window"]["first"].isNotNull())
    spans = F.transform(mixed, lambda f: F.struct(
        (f["at"] + f["window"]["first"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
        (f["at"] + f["window"]["last"]).alias("end")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_NONE))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])))


def scan(docs: DataFrame, text_col: str = "text", allowed: list[str] | None = None) -> DataFrame:
    """``docs`` with the array ``secrets`` of (start, kind, end), by start and then kind.

    ``kind`` is a position in KINDS.  ``allowed`` are patterns of harmless strings;
    they suppress only what entropy finds, and only the parts between separators
    in which they occur.  Null and empty texts have no secrets.
    A column of this name in ``docs`` is replaced, and repeated rows stay.
    """
    allowed = ALLOWED if allowed is None else allowed
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [_assign_spans(text), _pattern_spans(text, "access", ACCESS), _pattern_spans(text, "hex", HEX)]
    found += [_entropy_spans(text, *c, allowed) for c in CLASSES]
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    return docs.select(*kept, F.array_sort(F.concat(*found)).alias("secrets"))

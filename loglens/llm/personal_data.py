"""Personal data in texts, found with SQL expressions only.

Regular expressions propose spans.  Checks confirm them: the Luhn sum of card
numbers, the remainder modulo 97 of bank accounts, the ranges of address
parts.  Words just before a span, or before the list it is in, raise its score.  Positions come from the
lengths of what lies between matches, as SQL functions return no offsets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds that need support from context are reported from this score on.
MIN_SCORE = 0.5
CONTEXT_CHARS = 50
CONTEXT_BONUS = 0.4
#: What stands between the members of a list; they share the context of the first.
LIST_GAP = r"^[^\p{L}\p{N}]*+(?:(?:and|or)[^\p{L}\p{N}]++)?$"

#: Matches of a text that are gathered at a time.
SLICE = 100

#: Countries by the length of their international bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Account numbers of exactly their country's length, in groups of four or unbroken."""

    def body(length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    each = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{body(length)}" for length, countries in ACCOUNT_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{each})(?![A-Za-z0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Whether the digits of ``value``, 12 to 19 of them, pass the Luhn check."""
    digits = _digits(value)
    weighted = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    total = F.aggregate(weighted, F.lit(0), lambda a, x: a + x)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def account_valid(value: Column) -> Column:
    """Whether an international bank account number has the remainder 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        number = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (rest * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(F.regexp_extract_all(turned, F.lit("[0-9A-Z]"), F.lit(0)), F.lit(0), step) == 1


def address_valid(value: Column) -> Column:
    """Whether all parts of a dotted address are at most 255; leading zeros do not count."""
    plain = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
    return F.forall(plain, lambda part: part.rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True  # reported whatever its score


# Repetitions are possessive and runs are entered at their start only, so that
# long runs of letters or digits take linear time.  None of this changes a match.
KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
        0.6,
        r"e-?mail|contact|write",
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", address_valid, 0.5, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", luhn_valid, 0.6, r"card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), 0.6, r"phone|\btel|mobile|call|fax"),
    Kind(
        "account",
        _account_pattern(),
        account_valid,
        0.6,
        r"iban|account|bank",
        always=False,
    ),
    Kind(
        "social_security",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda v: ~v.rlike("^(000|666|9)") & ~v.rlike("-00-|-0000$"),
        0.3,
        r"ssn|social security|tax(payer)? id",
        always=False,
    ),
]
BASE_KINDS = ["email", "ip", "card", "phone"]
SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _slices(items: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(SLICE))
    return F.transform(starts, lambda at: F.slice(items, at, F.lit(SLICE)))


def _walk(items: Column, first: dict[str, Column], row: str, step: Callable[[Column, Column], tuple[dict[str, Column], Column, Column]]) -> Column:
    """Go through ``items`` in order and return the rows of type ``row`` that ``step`` gives on the way.

    ``step`` takes the state, which begins as ``first``, and an item; it
    returns the next state, a row, and whether to keep that row.  A fold copies
    all it has gathered at every step.  So a first pass only finds the state in
    which each slice of items begins, and a second one gathers the rows of each
    slice by itself: a text with many matches takes time in proportion to them.
    """

    def state(columns: dict[str, Column], *more: Column) -> Column:
        return F.struct(*[value.alias(name) for name, value in columns.items()], *more)

    def gather(done: Column, item: Column) -> Column:
        columns, new, keep = step(done, item)
        return state(columns, F.when(keep, F.concat(done["rows"], F.array(new))).otherwise(done["rows"]).alias("rows"))

    def rows_of(part: Column, start: Column) -> Column:
        nothing = F.expr(f"cast(array() as array<{row}>)").alias("rows")
        return F.aggregate(part, state({name: start[name] for name in first}, nothing), gather, lambda done: done["rows"])

    def rows(parts: Column) -> Column:
        starts = F.aggregate(
            F.slice(parts, F.lit(1), F.size(parts) - 1),
            F.array(state(first)),
            lambda done, part: F.concat(done, F.array(F.aggregate(part, F.element_at(done, -1), lambda now, item: state(step(now, item)[0])))),
        )
        return F.flatten(F.zip_with(parts, starts, rows_of))

    return _once(_once(items, _slices), rows)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """All confirmed spans of one kind, in order."""
    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value")
    )

    def step(done: Column, x: Column) -> tuple[dict[str, Column], Column, Column]:
        start = done["at"] + F.length(x["gap"])
        before = F.right(F.concat(done["near"], done["value"], x["gap"]), F.lit(CONTEXT_CHARS))
        near = F.when((done["value"] != "") & x["gap"].rlike(LIST_GAP), done["near"]).otherwise(before)
        value = F.coalesce(x["value"], F.lit(""))
        span = F.struct(start.alias("start"), x["value"].alias("value"), near.alias("near"))
        return {"at": start + F.length(value), "near": near, "value": value}, span, x["value"].isNotNull()

    walked = _walk(found, {"at": F.lit(0), "near": F.lit(""), "value": F.lit("")}, "struct<start:int,value:string,near:string>", step)
    scored = F.transform(
        F.filter(walked, lambda s: kind.valid(s["value"])),
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(rank).alias("rank"),
            (s["start"] + F.length(s["value"])).alias("end"),
            F.lit(kind.name).alias("kind"),
            (F.lit(kind.score) + F.when(F.lower(s["near"]).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)).alias("score"),
        ),
    )
    return scored if kind.always else F.filter(scored, lambda s: s["score"] >= MIN_SCORE)


def with_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """``docs`` with the personal data of each whole text in ``spans_col``.

    That is an array of (start, rank, end, kind, score), ordered by start and
    then by kind as listed in ``KINDS``.  Positions count characters and
    ``end`` is exclusive.  Spans of different kinds may overlap.  A null or
    empty text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Most texts lack the one character or digit run a kind needs and skip its expressions.
    hints = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]")}
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    each = [F.when(hints.get(k.name, text.rlike("[0-9]{2}")), _spans(text, i, k)).otherwise(none) for i, k in enumerate(KINDS)]
    return docs.withColumn(spans_col, F.array_sort(F.concat(*each)))


def span_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row, how much personal data of each base kind its text has, and where all of it lies.

    ``spans`` lists kind:start:end of every span; ``base_sha256`` is the digest
    of the same list for the base kinds alone.
    """
    found = with_personal_data(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", "found").select("doc_id", "found")
    base = F.filter("found", lambda s: s["rank"] < len(BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"),
    )


def redact(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets.

    Overlapping spans are replaced together, by the kind of the first.  Texts
    without personal data, null texts included, stay as they are.
    ``length_col`` names a column that holds the text's length, if there is one.
    """
    found = with_personal_data(docs, text_col, "_found")
    text = F.col(text_col)

    def step(done: Column, s: Column) -> tuple[dict[str, Column], Column, Column]:
        piece = F.struct(done["at"].alias("at"), s["start"].alias("end"), s["kind"].alias("kind"))
        return {"at": F.greatest(done["at"], s["end"])}, piece, s["start"] >= done["at"]

    def joined(pieces: Column) -> Column:
        """The text of a slice of pieces; each is looked up in the slice's own stretch, not in the whole text."""
        first = pieces[0]["at"]
        stretch = F.substring(text, first + 1, F.element_at(pieces, -1)["end"] - first)

        def piece(t: Column, p: Column) -> Column:
            return F.concat(F.substring(t, p["at"] - first + 1, p["end"] - p["at"]), F.lit("["), F.upper(p["kind"]), F.lit("]"))

        return _once(stretch, lambda t: F.array_join(F.transform(pieces, lambda p: piece(t, p)), ""))

    kept = _walk(F.col("_found"), {"at": F.lit(0)}, "struct<at:int,end:int,kind:string>", step)
    start = _once(kept, lambda pieces: F.array_join(F.transform(_slices(pieces), joined), ""))
    rest = F.array_max(F.transform("_found", lambda s: s["end"]))
    done = F.concat(start, F.substring(text, rest + 1, F.length(text)))
    out = found.withColumn("_clean", F.when(F.size("_found") > 0, done))
    changed = {text_col: F.coalesce("_clean", text_col)}
    if length_col:
        kind = docs.schema[length_col].dataType
        changed[length_col] = F.when(F.col("_clean").isNull(), F.col(length_col)).otherwise(F.length("_clean").cast(kind))
    return out.withColumns(changed).select(*docs.columns)

"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of pattern characters is only tried from its first character or from
# the end of the last match; later starts would meet the same end and fail.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"
SECRET = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: kind: (pattern, characters without which no match exists, words that make it likelier, score without them)
KINDS = {
    "email": (EMAIL, "@", "mail|contact|kontakt|correo|courriel", 0.9),
    "ip": (IP, ".", "ip|server|host|address|login", 0.7),
    "card": (CARD, "", "card|visa|credit|karte|carte|tarjeta|payment", 0.8),
    "phone": (PHONE, "+", "phone|tel|call|mobile|fax|anruf", 0.8),
    "iban": (IBAN, "", "iban|bank|account|konto|compte|cuenta", 0.8),
    "secret": (SECRET, "", r"(?:[a-z]+[_-])*(?:token|key|secret|password|passwd|pwd|credential|auth|bearer|passwort|clave)", 0.4),
    "local_phone": (LOCAL_PHONE, "", "phone|tel|call|mobile|fax|anruf", 0.3),
}
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS, CONTEXT_GAIN = 40, 0.2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder of an account number, its first four characters moved to the end and letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    chars = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def step(left: Column, c: Column) -> Column:
        letter = F.ascii(c) >= 65
        number = F.when(letter, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
        return ((left * F.when(letter, 100).otherwise(10) + number) % 97).cast("int")

    return F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0), step)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return _mod97(value) == 1
    if kind == "secret":
        # Random text, unlike long words, paths and numbers, mixes letters with digits and repeats few characters.
        different = F.size(F.array_distinct(F.split(value, "")))
        return (F.length(_digits(value)) >= 3) & value.rlike("[A-Za-z]") & (different >= 10)
    return F.lit(True)


def _placed(matches: Column, gaps: Column) -> Column:
    """Each match with its place, summed from the lengths of what stands between matches."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts"))

    def step(done: Column, pair: Column) -> Column:
        here = done["at"] + F.length(pair["gap"])
        return F.struct(
            (here + F.length(pair["value"])).alias("at"), F.concat(done["starts"], F.array(here)).alias("starts")
        )

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, g: F.struct(m.alias("value"), g.alias("gap")))
    return F.zip_with(matches, F.aggregate(pairs, start, step)["starts"], lambda m, s: F.struct(m.alias("value"), s.alias("start")))


def _check(kind: str):
    return lambda x: _valid(kind, x["value"])


def _scored(kind: str, near: str, score: float):
    """The span of a match; words of its kind close by raise its score."""

    def span(x: Column) -> Column:
        end = x["start"] + F.length(x["value"])
        left = F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0))
        around = F.substr(F.col("_text"), (left + 1).cast("int"), (end - left + CONTEXT_CHARS).cast("int"))
        gain = F.when(around.rlike(rf"(?i)\b(?:{near})"), CONTEXT_GAIN).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), end.alias("end"), F.round(F.lit(score) + gain, 2).alias("score")
        )

    return span


def find_personal_data(docs: DataFrame, text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """Add `pii`: an array of (kind, start, end, score), by kind, then start, in code points.

    E-mail addresses, IP addresses, payment cards and international phone
    numbers that pass their checks are always kept; account numbers, access
    tokens and national phone numbers only from `least_score` on and where they overlap
    none of the former.  A NULL or empty text has an empty array.  All input
    columns stay as they are, but for one named `pii` in any case, which is replaced.
    """
    names = [c for c in docs.columns if c.lower() != "pii"]
    rows = docs.select(F.struct(*names).alias("_row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.withColumn("_digit", F.col("_text").rlike("[0-9]"))
    none = F.array().cast("array<string>")
    for kind, (pattern, needs, _, _) in KINDS.items():
        may = (F.col("_digit") if kind != "email" else F.lit(True)) & F.contains("_text", F.lit(needs))
        rows = rows.withColumn(f"_{kind}", F.when(may, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).otherwise(none))
    for kind, (pattern, _, near, score) in KINDS.items():
        found = F.col(f"_{kind}")
        placed = F.filter(_placed(found, F.split("_text", pattern, -1)), _check(kind))
        empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
        rows = rows.withColumn(f"_{kind}", F.when(F.size(found) > 0, F.transform(placed, _scored(kind, near, score))).otherwise(empty))
    base = F.concat(*(F.col(f"_{k}") for k in BASE_KINDS))
    rows = rows.withColumn("_base", base)
    for kind in KINDS:
        if kind not in BASE_KINDS:
            free = lambda x: (x["score"] >= least_score) & ~F.exists("_base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
            rows = rows.withColumn(f"_{kind}", F.filter(f"_{kind}", free))
    return rows.select("_row.*", F.concat("_base", *(f"_{k}" for k in KINDS if k not in BASE_KINDS)).alias("pii"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every found span by its kind in brackets; other columns and NULL texts stay.

    Where spans overlap, the one that starts first is replaced and the later
    one cut to what is left of it.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, x: Column) -> Column:
        before = F.substr(text, (done["at"] + 1).cast("int"), F.greatest(x["start"] - done["at"], F.lit(0)).cast("int"))
        out = F.concat(done["out"], before, F.lit("["), F.upper(x["kind"]), F.lit("]"))
        return F.when(x["end"] > done["at"], F.struct(x["end"].alias("at"), out.alias("out"))).otherwise(done)

    by_place = F.array_sort(F.transform("pii", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    found = found.withColumn("done", F.when(F.size("pii") > 0, F.aggregate(by_place, start, step)))
    clean = F.when(F.col("done").isNull(), text).otherwise(
        F.concat(F.col("done.out"), F.substr(text, (F.col("done.at") + 1).cast("int")))
    )
    return found.select(*(clean.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))

"""Find secrets in text: known credential forms, and strings of high entropy.

All of it is column expressions, so texts stay in the JVM.  A pattern's
matches and the gaps between them give the offsets: the gaps come from a
split by the same pattern, and running lengths add up to positions.

The entropy check slides a window over each long candidate string.  It keeps a count per
character.  Entering and leaving characters change two counts, and the sum of
c * log2(c) over the counts c by one term each, so a step costs the same at any width.
Strings are walked in overlapping pieces of bounded length, up to the first piece with
a window that reaches the threshold.  A candidate is a secret when some window reaches the threshold of the
candidate's character class and no allow-list pattern explains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
PIECE = 10_000
# Bits of entropy a window must reach, by the characters of its string: hexadecimal digits,
# letters of one case, letters of both cases, and all else.  A window of 20 random characters
# holds about 3.3, 3.8, 4.0 and 4.1 bits, joined words about 3.5.
HEX_BITS, LETTER_BITS, BOTH_CASES_BITS, MIXED_BITS = 3.0, 4.0, 3.9, 3.8
# Long strings that are no secrets: plain numbers and dates, UUIDs, and strings of
# up to 64 characters with a placeholder.
ALLOWED = (r"^[0-9/_=+-]*$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           r"|^(?=.{1,64}$).*(?i:example|placeholder|xxxx|0000|1234567)")


def is_path(found: Column) -> Column:
    """Whether a string is a file path: lower-case names of up to 15 characters between slashes."""
    return (found.rlike("^[a-z0-9_/-]*$") & found.rlike("/[a-z0-9_-]+/")
            & ~found.rlike("[a-z0-9_-]{16}|//"))


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, end, kind, found) for all leftmost, non-overlapping matches.

    Offsets count characters from 0; ``end`` is exclusive.  The pattern must
    not match the empty string.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,found:string>>")

    def add(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["found"].alias("found"))
        return F.when(pair["found"].isNull(), state).otherwise(F.struct(
            end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)
    return F.when(text.rlike(pattern), walked["spans"]).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of assigned credentials, access keys and long hexadecimal strings."""
    assigned = F.filter(matches(text, ASSIGN, "assign"),
                        lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= 6)
    return F.concat(assigned, matches(text, ACCESS, "access"), matches(text, HEX, "hex"))


def window_entropy(found: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``width`` characters in a row.

    For strings of candidate characters.  Shorter ones have no window and a value below 0.
    """
    def term(n):
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def change(char, by):  # counts start at "+", the first candidate character
        return F.struct((F.ascii(char) - 42).alias("at"), F.lit(by).alias("by"))

    def step(state, change):
        at, by = change["at"], change["by"]
        n = F.get(state["counts"], at - 1)
        size, total = state["size"] + by, state["total"] + term(n + by) - term(n)
        full = (size == width) & (by > 0)
        return F.struct(
            F.concat(F.slice(state["counts"], F.lit(1), at - 1), F.array(n + by),
                     F.slice(state["counts"], at + 1, F.lit(80))).alias("counts"),
            size.alias("size"), total.alias("total"),
            F.when(full, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    chars = F.split(found, "")
    left = F.concat(F.array_repeat(F.lit(""), width), chars)  # what leaves when a character enters
    changes = F.flatten(F.zip_with(chars, F.slice(left, F.lit(1), F.length(found)), lambda new, old: F.when(
        old == "", F.array(change(new, 1))).otherwise(F.array(change(old, -1), change(new, 1)))))
    start = F.struct(F.array_repeat(F.lit(0), 80).alias("counts"), F.lit(0).alias("size"),
                     F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
    return F.log2(F.lit(float(width))) - F.aggregate(changes, start, step)["least"] / width


def high_entropy(text: Column) -> Column:
    """Spans of candidate strings whose entropy marks them as generated."""
    pieces = f"(?=(.{{1,{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"

    def generated(found):
        needed = (F.when(found.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS)
                  .when(found.rlike("^([a-z/_=+-]+|[A-Z/_=+-]+)$"), LETTER_BITS)
                  .when(found.rlike("^[A-Za-z/_=+-]+$"), BOTH_CASES_BITS).otherwise(MIXED_BITS))
        return F.exists(F.regexp_extract_all(found, F.lit(pieces), 1),
                        lambda piece: window_entropy(piece) >= needed)

    return F.filter(matches(text, CANDIDATE, "entropy"), lambda m: ~m["found"].rlike(ALLOWED)
                    & ~is_path(m["found"]) & generated(m["found"]))


def _digest(spans: Column) -> Column:
    """kind:start:end of all spans by start, then kind as listed, comma-joined."""
    rank = {"assign": 0, "access": 1, "hex": 2, "entropy": 3}
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"], F.element_at(F.create_map(*[F.lit(x) for p in rank.items() for x in p]),
                                 s["kind"]), s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, known, added): the spans of every row, as arrays of (start, end, kind, found).

    ``added`` holds the high-entropy strings that overlap no known secret.  A
    NULL text counts as empty and gives empty arrays.  Every input row gives
    one row, whether ids repeat or are NULL.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("doc_id"), known_secrets(whole).alias("known"),
                        high_entropy(whole).alias("more"))
    apart = F.filter("more", lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"])
                                                 & (m["start"] < k["end"])))
    return found.select("doc_id", "known", apart.alias("added"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per known kind, a digest of the known spans, and all spans as text."""
    n = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", n("assign").alias("n_assign"), n("access").alias("n_access"),
        n("hex").alias("n_hex"), F.sha2(_digest(F.col("known")), 256).alias("base_sha256"),
        _digest(F.concat("known", "added")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Documents with every secret replaced by ``mark``; n_chars follows the new text.

    All documents stay.  Columns and their order do not change.
    """
    whole = F.coalesce("_row.text", F.lit(""))

    def cut(state, s):
        gap = F.substring(whole, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(
            s["end"].alias("at"), F.concat(state["out"], gap, F.lit(mark)).alias("out"))
        ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                             state["out"].alias("out")))

    found = docs.select(F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("_row")).select(
        "_row", F.array_sort(F.concat(known_secrets(whole), high_entropy(whole))).alias("_spans"))
    done = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut)
    rest = F.concat(done["out"], F.substring(whole, done["at"] + 1, F.length(whole)))
    found = found.select("_row", F.when(F.size("_spans") > 0, rest).alias("_new"))
    new = {"text": F.coalesce("_new", "_row.text"),
           "n_chars": F.coalesce(F.length("_new").cast("long"), "_row.n_chars")}
    return found.select(*[new.get(n, F.col(f"_row.`{n}`")).alias(n) for n in docs.columns])

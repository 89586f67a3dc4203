"""Chat formatting of typed content parts, reversibly and with a loss mask.

A message is a list of parts: text, image, audio or document.  Each kind has a
handler that says what stands for the part in the formatted text and how many
tokens it will take once the model's encoder expands it; attachments keep their
references in the order of their placeholders.  Control strings that occur
inside texts -- of this template and of other common ones -- are escaped so that
they can neither end a turn nor open one, and can be restored exactly.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = ("array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>")
TURN, END = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"
# An opening bracket, any backslashes, and the rest of a control string.
CONTROL = r"([<\[])(\\*)(\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put one more backslash behind the bracket that opens a control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _tiles(pixels: Column) -> Column:
    return F.ceil(F.coalesce(pixels, F.lit(0)) / 28).cast("long")


# Per kind of attachment: its placeholder and the tokens it expands to (28-pixel tiles, 25 a second, 256 a page).
ATTACHMENTS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "image": ("<|image|>", lambda p: _tiles(p["width"]) * _tiles(p["height"])),
    "audio": ("<|audio|>", lambda p: F.ceil(F.coalesce(p["seconds"], F.lit(0.0)) * 25).cast("long")),
    "document": ("<|document|>", lambda p: F.coalesce(p["pages"], F.lit(0)).cast("long") * 256),
}


def visit(parts: Column, text: Callable[[Column], Column], attachment: Callable[[Column, str], Column]) -> Column:
    """Apply the handler of its kind to every part, in order.

    A part without a kind, or of an unknown one, is handled as text.
    """
    def handle(part: Column) -> Column:
        handled = text(part)
        for kind in ATTACHMENTS:
            handled = F.when(part["type"] == kind, attachment(part, kind)).otherwise(handled)
        return handled

    return F.transform(F.coalesce(parts, F.array().cast(PARTS)), handle)


def content(parts: Column) -> Column:
    """The parts as one text: escaped texts and placeholders.

    Neighbouring texts are joined before they are escaped, as a control string may begin in one and end in the next.
    """
    nothing = F.lit(None).cast("string")

    def piece(text: Column, placeholder: Column) -> Column:
        return F.struct(text.alias("text"), placeholder.alias("placeholder"))

    pieces = visit(parts, lambda p: piece(F.coalesce(p["text"], F.lit("")), nothing),
                   lambda p, kind: piece(F.lit(""), F.lit(ATTACHMENTS[kind][0])))

    def add(found: Column, p: Column) -> Column:
        closed = F.struct(F.concat(found["done"], escape(found["open"]), p["placeholder"]).alias("done"), F.lit("").alias("open"))
        return F.when(p["placeholder"].isNotNull(), closed).otherwise(
            F.struct(found["done"].alias("done"), F.concat(found["open"], p["text"]).alias("open")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(pieces, start, add, lambda found: F.concat(found["done"], escape(found["open"])))


def attachments(parts: Column) -> Column:
    """kind, ref and tokens of every attachment, in the order of the placeholders."""
    none = F.lit(None).cast("struct<kind:string,ref:string,tokens:bigint>")
    found = visit(parts, lambda p: none, lambda p, kind: F.struct(
        F.lit(kind).alias("kind"), p["ref"].alias("ref"), ATTACHMENTS[kind][1](p).alias("tokens")))
    return F.filter(found, lambda a: a.isNotNull())


def _role(role: Column) -> Column:
    """A role on one line: backslashes doubled, line feeds written as \\n, control strings escaped."""
    plain = F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return escape(plain)


def _plain_role(role: Column) -> Column:
    """Undo :func:`_role`; between doubled backslashes, a backslash and n is a line feed."""
    runs = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(runs, lambda r: F.replace(r, F.lit("\\n"), F.lit("\n"))), "\\")


def text_part(text: Column) -> Column:
    """A plain text as a list of one part."""
    fields = [F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("width"),
              F.lit(None).alias("height"), F.lit(None).alias("seconds"), F.lit(None).alias("pages")]
    return F.array(F.struct(*fields)).cast(PARTS)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row a conversation from ``messages`` (conv_id, turn, role, parts).

    ``segments`` holds the formatted text in pieces of (text, loss): joined they are
    the whole text, and those with ``loss`` are what a model is trained on -- the
    content of each assistant turn.  ``attachments`` lists the references in order,
    ``attachment_tokens`` their expanded length.  Turns are ordered by ``turn``
    (missing first), equal ones by role and text; missing roles and texts are empty.
    """
    turns = messages.select(
        "conv_id", F.struct("turn", _role(F.col("role")).alias("role"), content(F.col("parts")).alias("text"),
                            attachments(F.col("parts")).alias("attachments")).alias("message"))

    def pieces(m: Column) -> Column:
        return F.array(F.struct(F.concat(F.lit(TURN), m["role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                       F.struct(m["text"].alias("text"), (m["role"] == TRAINED_ROLE).alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
            .select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"),
                    F.flatten(F.transform("messages", lambda m: m["attachments"])).alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])))


def formatted(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: role and text as they were (placeholders stay)."""
    def turn(t: Column) -> Column:
        line = F.instr(t, "\n")
        return F.struct(_plain_role(F.substr(t, F.lit(1), line - 1)).alias("role"),
                        unescape(F.substr(t, line + 1, F.length(t) - line - len(END))).alias("text"))

    return F.transform(F.filter(F.split(text, r"<\|turn\|>"), lambda t: t != ""), turn)

"""Rebuild chat logs from events and render them as training text.

A log holds what happened, in order: messages, streamed pieces of a message,
edits, regenerations and deletions. The last full text of a message counts, with
the pieces streamed after it. Turns are rendered between markers that no text can
imitate, and a loss mask covers what the assistant said.

Everything is DataFrame expressions. Pieces are folded per message before
conversations are put together, so a task holds one conversation's final text
and never its whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events that begin a message's text anew; "delta" adds to it and "delete" removes the message.
FULL = ("message", "edit", "regenerate")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into final messages.

    ``events`` has ``conv_id``, ``turn``, ``seq`` (order of the events), ``kind``
    ("message", "delta", "edit", "regenerate" or "delete"), ``role`` and
    ``text``. Returns ``conv_id``, ``turn``, ``role`` and ``text``.

    A regeneration with no text waits for its deltas. A message with no event
    after its deletion is left out. A NULL text adds nothing, a NULL kind counts
    as "message", and the last role that isn't NULL stays. Events of equal
    ``seq`` are ordered by kind, role and text. Other columns are ignored.
    """
    kind = F.coalesce("kind", F.lit("message"))
    e = events.select("conv_id", "turn", "seq", kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    order = F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("by"), "text")
    message = Window.partitionBy("conv_id", "turn")
    begun = F.max(F.when(F.col("kind").isin(*FULL, "delete"), order)).over(message)
    last_role = F.max_by("role", F.when(F.col("role").isNotNull(), order)).over(message)
    live = e.select("conv_id", "turn", "kind", last_role.alias("role"), "text", order.alias("order"), begun.alias("begun")).where(
        "begun is null or order >= begun"
    )
    pieces = F.sort_array(F.collect_list(F.struct("order", F.when(F.col("kind") == "delete", "").otherwise(F.col("text")).alias("text"))))
    return (
        live.groupBy("conv_id", "turn", "role")
        .agg(F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"),
             F.max("order")["kind"].alias("last"))
        .where("last <> 'delete'")
        .drop("last")
    )


MARK, TAIL = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    """Write ``&`` and ``<`` so that no text holds a marker."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def render(messages: DataFrame) -> DataFrame:
    """Render each conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    A turn reads ``<turn>role``, line end, text, ``</turn>``, line end, with role and text
    escaped and line ends in a role written ``&nl;``. ``loss_mask`` has an entry
    for each assistant text: ``turn`` (from 1), and ``start`` and ``length`` in
    characters, counted from the end of the turn's ``<turn>``.

    Turns are sorted by ``turn``, then role and text, and repeated ones all
    stay. NULL roles and texts are empty; messages with a NULL ``conv_id`` form
    one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.replace(escape(role), F.lit("\n"), F.lit("&nl;")), F.lit("\n"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    masked = F.transform("turns", lambda t, i: F.when(t["role"] == "assistant", F.struct(
        (i + 1).alias("turn"), F.length(t["head"]).alias("start"), F.length(t["body"]).alias("length"))))
    written = F.transform("turns", lambda t: F.concat(F.lit(MARK), t["head"], t["body"], F.lit(TAIL)))
    return turns.select("conv_id", F.array_join(written, "").alias("formatted"), F.array_compact(masked).alias("loss_mask"))


def split_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, each from behind its ``<turn>``."""
    parts = F.split(formatted, MARK, -1)
    return F.slice(parts, F.lit(2), F.size(parts))


def read_turns(formatted: Column) -> Column:
    """Array of ``role`` and ``text``, read back from a rendered conversation."""

    def turn(part: Column) -> Column:
        end = F.instr(part, "\n")
        role = F.replace(F.substring(part, F.lit(1), end - 1), F.lit("&nl;"), F.lit("\n"))
        text = F.substring(part, end + 1, F.length(part) - end - len(TAIL))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(split_turns(formatted), turn)


def read_loss(formatted: Column, loss_mask: Column) -> Column:
    """The text under each entry of the loss mask, unescaped."""
    turns = split_turns(formatted)
    return F.transform(loss_mask, lambda m: unescape(F.substring(F.get(turns, m["turn"] - 1), m["start"] + 1, m["length"])))


def message_events(conversations: DataFrame) -> DataFrame:
    """An event per row of a table of finished messages (``conv_id``, ``turn``,
    ``role``, ``text``). Rows of one turn are messages of their own, by role and text."""
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select("conv_id", number.alias("turn"), number.alias("seq"), F.lit("message").alias("kind"), "role", "text")


def format_digests(events: DataFrame) -> DataFrame:
    """Rebuild and render conversations, and describe each by what is read back
    from its rendered form: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line
    end, text, line end per turn), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``."""
    talks = render(final_messages(events))
    read = talks.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("bigint").alias("formatted_chars"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss_mask")), "").alias("loss"),
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )

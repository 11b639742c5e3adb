"""The watchlist, derived from its add/remove command log.

Commands apply in ``seq`` order with exact symbols; an empty symbol is
rejected. Because ``add`` always leaves a symbol watched and ``remove`` always
leaves it unwatched, the state after a command depends only on that command,
and an ``add`` starts a watch exactly when the symbol's previous command was
not an ``add``. So the current watchlist needs only per-symbol aggregates
(mergeable, skew-safe), and the watch intervals need only each command's
predecessor, found without sorting a whole symbol in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import previous_in_order, running_max_before
from ..functions.time import utc_date


def valid_commands(commands: DataFrame) -> DataFrame:
    """Commands that take part: a non-empty symbol and a known operation."""
    return commands.where(
        (F.col("symbol") != "") & F.col("symbol").isNotNull() & F.col("op").isin("add", "remove")
    ).select("seq", "symbol", "op", "command_time")


def watchlist_state(commands: DataFrame) -> DataFrame:
    """The symbols watched after the last command, with the time each watch began.

    Per symbol: the last command decides whether it is watched; the watch began
    with the first add after the last remove."""
    valid = valid_commands(commands)
    last = valid.groupBy("symbol").agg(
        F.max_by("op", "seq").alias("last_op"),
        F.max(F.when(F.col("op") == "remove", F.col("seq"))).alias("last_remove_seq"),
    )
    watched = last.where(F.col("last_op") == "add").select("symbol", "last_remove_seq")
    adds = valid.where(F.col("op") == "add").join(watched, "symbol")
    current = adds.where(
        F.col("last_remove_seq").isNull() | (F.col("seq") > F.col("last_remove_seq"))
    )
    return current.groupBy("symbol").agg(F.min_by("command_time", "seq").alias("since"))


def live_commands(commands: DataFrame) -> DataFrame:
    """The commands that decide the watchlist whatever comes after them: of each symbol
    its last remove and all adds since. ``watchlist_state`` is the same for them, also
    together with later or delayed commands."""
    valid = valid_commands(commands)
    removed = F.max(F.when(F.col("op") == "remove", F.col("seq"))).alias("removed")
    last = valid.groupBy("symbol").agg(removed)
    kept = valid.join(last, "symbol").where(F.col("removed").isNull() | (F.col("seq") >= F.col("removed")))
    return kept.select(*valid.columns)


def subscription_intervals(commands: DataFrame) -> DataFrame:
    """One row per watch: start and start_seq of the add that began it, end and
    end_seq of the remove that ended it (null while still watched).

    An add begins a watch when the symbol's previous command is not an add. The
    watch ends at the first remove after it in seq order: every command between
    is a repeated add, so that remove always follows an add and takes effect."""
    valid = valid_commands(commands)
    with_prev = previous_in_order(valid, ["symbol"], "seq", ["op"])
    marked = with_prev.select(
        "symbol",
        "seq",
        "op",
        "command_time",
        "prev_op",
        (-F.col("seq")).alias("neg_seq"),
        F.when(
            F.col("op") == "remove",
            F.struct((-F.col("seq")).alias("neg_seq"), F.col("command_time").alias("time")),
        ).alias("remove"),
    )
    # The first remove after each command: the greatest negated seq among the
    # removes with a greater seq.
    with_next = running_max_before(marked, ["symbol"], "neg_seq", "remove", "next_remove")
    starts = with_next.where(
        (F.col("op") == "add") & (F.col("prev_op").isNull() | (F.col("prev_op") == "remove"))
    )
    return starts.select(
        "symbol",
        F.col("command_time").alias("start"),
        F.col("next_remove.time").alias("end"),
        F.col("seq").alias("start_seq"),
        (-F.col("next_remove.neg_seq")).alias("end_seq"),
    )


def _interval_join(
    rows: DataFrame, intervals: DataFrame, commands: DataFrame, time: str = "trade_time"
) -> DataFrame:
    # Each interval starts with a command, so the log's size bounds theirs.
    bounds = intervals.select("symbol", "start", "end")
    t = rows.alias("t")
    i = bounds.alias("i")
    cond = (
        (F.col("t.symbol") == F.col("i.symbol"))
        & (F.col(f"t.{time}") >= F.col("i.start"))
        & (F.col("i.end").isNull() | (F.col(f"t.{time}") < F.col("i.end")))
    )
    return t.join(i, cond, "left_semi")


def subscription_filter(ticks: DataFrame, commands: DataFrame) -> DataFrame:
    """Ticks that fall inside a watch interval of their symbol; once each.
    The intervals are broadcast when their count is proven small, so the ticks
    are not shuffled; otherwise adaptive execution splits hot symbols."""
    return _interval_join(ticks, subscription_intervals(commands), commands)


def watched_quote_poll(quotes: DataFrame, commands: DataFrame) -> DataFrame:
    """Quote rows whose symbol was watched when their response was fetched: a
    watch interval of the symbol has start <= fetched_at < end (no end: still
    watched). These are the quotes a poller that follows the watchlist collects."""
    return _interval_join(quotes, subscription_intervals(commands), commands, time="fetched_at")


def watchlist_filter(ticks: DataFrame, commands: DataFrame, complement: bool = False) -> DataFrame:
    """Ticks of symbols on the final watchlist (or, with ``complement``, of the
    other symbols)."""
    watched = watchlist_state(commands).select("symbol")
    return ticks.join(watched, "symbol", "left_anti" if complement else "left_semi").select(*ticks.columns)


def watchlist_daily_snapshot(commands: DataFrame) -> DataFrame:
    """Per UTC date from the first command's to the last command's, the symbols
    watched at the end of that day and the start of their watch.

    The state at the end of date d applies, in seq order, the commands timed
    before the next midnight; command times may run a little out of seq order,
    so that set need not be a seq prefix. An add takes part from the date of its
    time (its entry date) and, in the state of date d, the symbol is watched
    exactly when some entered add has no entered remove after it in seq order;
    the earliest such add gives ``since``. So an add is active from its entry
    date up to the first entry date of any later remove. It can only be the
    earliest active add before an earlier add of the same watch (no remove in
    between) has entered, because from then on that one is active whenever it
    is. Each add is expanded over the dates left after both limits, so the work
    is proportional to the output however often adds repeat, and no symbol is
    sorted in one task."""
    valid = valid_commands(commands).withColumn(
        "entry_day", F.unix_date(utc_date(F.col("command_time")))
    )
    # The span ends on the date of the latest command, rejected ones included.
    last_day = commands.agg(F.unix_date(utc_date(F.max("command_time")))).first()[0]
    if last_day is None:
        return valid.sparkSession.createDataFrame([], "snapshot_date date, symbol string, since timestamp")
    marked = valid.select(
        "symbol",
        "seq",
        "op",
        "command_time",
        "entry_day",
        (-F.col("seq")).alias("neg_seq"),
        F.when(F.col("op") == "remove", -F.col("entry_day")).alias("neg_remove_day"),
        F.when(F.col("op") == "remove", F.col("seq")).alias("remove_seq"),
    )
    # Smallest entry day of any later remove: a running maximum of the negated
    # day over the negated seq.
    marked = running_max_before(marked, ["symbol"], "neg_seq", "neg_remove_day", "neg_end_day")
    # The watch an add belongs to: the last remove before it (-1 for none).
    marked = running_max_before(marked, ["symbol"], "seq", "remove_seq", "watch")
    adds = marked.where(F.col("op") == "add").select(
        "symbol",
        "seq",
        "command_time",
        "entry_day",
        "neg_end_day",
        F.coalesce(F.col("watch"), F.lit(-1)).alias("watch"),
        (-F.col("entry_day")).alias("neg_entry_day"),
    )
    # Smallest entry day of an earlier add of the same watch.
    adds = running_max_before(adds, ["symbol", "watch"], "seq", "neg_entry_day", "neg_earlier_day")
    end_day = F.least(
        F.coalesce(-F.col("neg_end_day") - 1, F.lit(last_day)),
        F.coalesce(-F.col("neg_earlier_day") - 1, F.lit(last_day)),
        F.lit(last_day),
    )
    active = adds.where(end_day >= F.col("entry_day")).select(
        "symbol",
        "seq",
        "command_time",
        F.explode(F.sequence(F.col("entry_day"), end_day)).alias("day"),
    )
    snap = active.groupBy("symbol", "day").agg(F.min_by("command_time", "seq").alias("since"))
    return snap.select(
        F.date_from_unix_date(F.col("day")).alias("snapshot_date"), "symbol", "since"
    )

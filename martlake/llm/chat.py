"""Chat transcripts from every speaker's point of view.

A dialogue of several speakers teaches more than one role.  For each of them it
is rendered once with that speaker as the assistant and all others as named
users, and only the assistant's words are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import stored
from martlake.operators.ranking import rank_rows

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
MARK = r"<\|(im_start|im_end)\|>"
PART_TURNS = 64


def _plain(said: Column) -> Column:
    """The text with a blank in each chat mark that it holds itself, so that nobody can forge a turn."""
    return F.regexp_replace(said, MARK, "<| $1|>")


def rotate_speakers(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each conversation once per speaker.

    turns has conv_id, turn, role (the speaker) and text; other columns are
    ignored.  Returns conv_id, speaker, part, n_turns, text and trained: the
    [begin, end) spans of the text, in code points, that the speaker said,
    each with the end mark that closes it.

    A conversation of more than ``part_turns`` turns is continued in further
    parts, so that no turn is lost.  Turns marked ``system`` are context for
    everyone and no speaker's, so every further part begins with those said
    before it; n_turns does not count them again.  A null role is the
    speaker "unknown", a null text is empty, and turns without a number come
    last.  Chat marks within a text or role get a blank, so they are plain text.
    Turns with the same number, repeated rows included, all stay, in the
    order of speaker and text.  An empty table gives an empty result.
    """
    said = turns.select("conv_id", "turn", _plain(F.coalesce(F.col("role").cast("string"), F.lit("unknown"))).alias("role"),
                        _plain(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    ranked = stored(rank_rows(said, [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")], ["conv_id"],
                              rank_col="place"))
    parts = ranked.withColumn("part", F.floor((F.col("place") - 1) / part_turns)).withColumn("repeated", F.lit(False))
    later = parts.where("part > 0").select(F.col("conv_id").alias("conversation"), F.col("part").alias("later")).distinct()
    context = (parts.where("role = 'system'")
               .join(later, F.col("conv_id").eqNullSafe(F.col("conversation")) & (F.col("part") < F.col("later")))
               .withColumn("part", F.col("later")).withColumn("repeated", F.lit(True)).select(*parts.columns))
    speakers = (ranked.where("role != 'system'")
                .select(F.col("conv_id").alias("conversation"), F.col("role").alias("speaker")).distinct())
    own = F.col("role") == F.col("speaker")
    head = F.when(own, "assistant").when(F.col("role") == "system", "system").otherwise(
        F.concat(F.lit("user name="), F.col("role")))
    lines = parts.union(context).join(speakers, F.col("conv_id").eqNullSafe(F.col("conversation"))).select(
        "conv_id", "speaker", "part", "place", "repeated",
        F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"), F.concat("text", F.lit(CLOSE)).alias("body"), own.alias("own"))
    whole = lines.groupBy("conv_id", "speaker", "part").agg(
        F.sort_array(F.collect_list(F.struct("place", "head", "body", "own"))).alias("lines"),
        F.count_if(~F.col("repeated")).cast("int").alias("n_turns"))
    return whole.select(
        "conv_id", "speaker", "part", "n_turns",
        F.expr("array_join(transform(lines, x -> concat(x.head, x.body)), '')").alias("text"),
        F.expr("""
            aggregate(lines, named_struct('at', 0, 'spans', cast(array() as array<struct<begin: int, end: int>>)),
                (a, x) -> named_struct(
                    'at', a.at + length(x.head) + length(x.body),
                    'spans', if(x.own, array_append(a.spans, named_struct(
                        'begin', a.at + length(x.head), 'end', a.at + length(x.head) + length(x.body))), a.spans)),
                a -> a.spans)""").alias("trained"))

"""Label rules of the play classifier, as column expressions.

A clutch play earns zero or more labels from eight independent rules, in a
fixed order: assist, steal, block, turnover, rebound, three-pointer,
two-pointer, free throw. A rule yields a label or null. A play whose message
type is null, or on which no rule fires, is labelled 'Other'.

"Late" means 1 to 10 seconds left; the late form of a label appends
' (Last 10 Seconds)'. Shots also have a clutch-margin form,
' (Clutch Margin)', for late shots in a tight score.

The rules read keyword flags that the caller computes once per row (see
`keyword_flag_columns`), so each description is searched once per keyword
however many rules use it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crunchtime.config import CLUTCH_SUFFIX, LATE_SUFFIX, OTHER_LABEL
from crunchtime.functions import keywords as K

# Names of the per-row flag columns the rules read.
FLAG_COLUMNS = {
    "three": "_F_THREE",
    "two": "_F_TWO",
    "missed": "_F_MISSED",
    "free_throw": "_F_FREE_THROW",
    "rebound": "_F_REBOUND",
    "turnover": "_F_TURNOVER",
    "assist": "_F_ASSIST",
    "steal": "_F_STEAL",
    "block": "_F_BLOCK",
}


def keyword_flag_columns(home: Column, visitor: Column) -> dict[str, Column]:
    """The flag columns, from the descriptions as delivered (null allowed)."""
    home_upper, visitor_upper = F.upper(home), F.upper(visitor)
    tests = {
        "three": K.is_three_pointer,
        "two": K.is_two_pointer,
        "missed": K.is_missed,
        "free_throw": K.is_free_throw,
        "rebound": K.is_rebound,
        "turnover": K.is_turnover,
        "assist": K.is_assist,
        "steal": K.is_steal,
        "block": K.is_block,
    }
    return {FLAG_COLUMNS[name]: test(home_upper, visitor_upper) for name, test in tests.items()}


@dataclass(frozen=True)
class PlayColumns:
    """The columns the label rules read.

    flags: keyword flags by name (see FLAG_COLUMNS); home_raw: the home
    description as delivered, read only by the side-aware shot rule;
    late: boolean, never null; margin: filled margin, home minus visitor.
    """

    msg_type: Column
    action_type: Column
    flags: dict
    home_raw: Column
    late: Column
    margin: Column
    name1: Column
    name2: Column
    name3: Column

    @classmethod
    def from_flag_columns(cls, msg_type, action_type, home_raw, late, margin, name1, name2, name3):
        flags = {name: F.col(column) for name, column in FLAG_COLUMNS.items()}
        return cls(msg_type, action_type, flags, home_raw, late, margin, name1, name2, name3)


def late_form(label: str, late: Column) -> Column:
    return F.when(late, F.lit(label + LATE_SUFFIX)).otherwise(F.lit(label))


def _gated(p: PlayColumns, fires: Column, label: Column) -> Column:
    """The label when the message type is known and the rule fires, else null."""
    return F.when(p.msg_type.isNotNull() & fires, label)


def _any_name(p: PlayColumns) -> Column:
    return F.coalesce(p.name1, p.name2, p.name3).isNotNull()


def label_assist(p: PlayColumns) -> Column:
    return _gated(p, p.flags["assist"], late_form("Assist", p.late))


def label_steal(p: PlayColumns) -> Column:
    return _gated(p, p.flags["steal"], late_form("STEAL", p.late))


def label_block(p: PlayColumns) -> Column:
    return _gated(p, p.flags["block"], late_form("BLOCK", p.late))


def label_turnover(p: PlayColumns) -> Column:
    return _gated(p, p.flags["turnover"] & _any_name(p), late_form("Turnover", p.late))


def label_rebound(p: PlayColumns) -> Column:
    return _gated(p, p.flags["rebound"] & _any_name(p), late_form("Rebound", p.late))


def _shot_label(p: PlayColumns, points: int, side_aware: bool) -> Column:
    """Made or missed shot worth `points`, with its late and clutch tiers.

    A miss is in the clutch tier when late and |margin| <= points; it has no
    late form. A make is in the clutch tier when late and the shooter's side
    trailed or was level by at most `points`. Without side_aware every shot is
    taken as a home shot (-points <= margin <= 0); with it a play without a
    home description is a visitor shot (0 <= margin <= points). A null margin
    is never in the clutch tier.
    """
    m = p.margin
    base_made = f"Made {points}-Point Shot"
    base_missed = f"Missed {points}-Point Shot"
    missed_clutch = p.late & m.between(-points, points)
    home_clutch = m.between(-points, 0)
    if side_aware:
        made_clutch = p.late & F.when(p.home_raw.isNotNull(), home_clutch).otherwise(m.between(0, points))
    else:
        made_clutch = p.late & home_clutch
    missed = F.when(F.coalesce(missed_clutch, F.lit(False)), F.lit(base_missed + CLUTCH_SUFFIX)).otherwise(
        F.lit(base_missed)
    )
    made = F.when(F.coalesce(made_clutch, F.lit(False)), F.lit(base_made + CLUTCH_SUFFIX)).otherwise(
        late_form(base_made, p.late)
    )
    return F.when(p.flags["missed"], missed).otherwise(made)


def label_three_pointer(p: PlayColumns, side_aware: bool = False) -> Column:
    fires = p.action_type.isNotNull() & p.flags["three"]
    return _gated(p, fires, _shot_label(p, 3, side_aware))


def label_two_pointer(p: PlayColumns, side_aware: bool = False) -> Column:
    fires = p.action_type.isNotNull() & p.flags["two"] & ~p.flags["three"]
    return _gated(p, fires, _shot_label(p, 2, side_aware))


def label_free_throw(p: PlayColumns) -> Column:
    label = F.when(p.flags["missed"], late_form("Missed Free Throw", p.late)).otherwise(
        late_form("Made Free Throw", p.late)
    )
    return _gated(p, p.flags["free_throw"], label)


def label_rules(p: PlayColumns, side_aware: bool = False) -> list[Column]:
    """The eight rule columns, in label order."""
    return [
        label_assist(p),
        label_steal(p),
        label_block(p),
        label_turnover(p),
        label_rebound(p),
        label_three_pointer(p, side_aware),
        label_two_pointer(p, side_aware),
        label_free_throw(p),
    ]


def found_labels(p: PlayColumns, side_aware: bool = False) -> Column:
    """The non-null labels of a play, in rule order (possibly empty)."""
    return F.array_compact(F.array(*label_rules(p, side_aware)))


def or_other(found: Column) -> Column:
    """The found labels, or ['Other'] when there are none."""
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(OTHER_LABEL)))

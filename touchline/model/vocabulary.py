"""Label constants used by the sources and exposed by the model."""

# Source tags.
HISTORY = "history"
CURRENT = "current"
MANUAL = "manual"

# Match sides and outcomes.
HOME = "home"
AWAY = "away"
SIDES = (HOME, AWAY)
WIN = "win"
DRAW = "draw"
LOSS = "loss"

# Event types in the current source's event log (not exhaustive).
GOAL_EVENT = "Goal"
SHOOTOUT_GOAL_EVENT = "Penalty Shootout Goal"
ASSIST_EVENT = "Assist"
YELLOW_CARD_EVENT = "Yellow Card"
RED_CARD_EVENT = "Red Card"

# Maps each count column to the event type it counts.
EVENT_COUNTS = {
    "goals": GOAL_EVENT,
    "shootout_goals": SHOOTOUT_GOAL_EVENT,
    "assists": ASSIST_EVENT,
    "yellow_cards": YELLOW_CARD_EVENT,
    "red_cards": RED_CARD_EVENT,
}

# Card types in the model.
YELLOW = "Yellow"
SECOND_YELLOW = "Second Yellow"
RED = "Red"

# Small lookup lists stored together in the cur_lookups table.
VENUE_LIST = "venues"
REFEREE_LIST = "referees"
STAGE_LIST = "stages"

GROUP_STAGE = "Group Stage"
MENS_COMPETITION = "Men's"

# Statistics reported by the current source per team and match.
MATCH_STATISTICS = (
    "possession_pct",
    "total_shots",
    "shots_on_target",
    "corners",
    "fouls",
    "offsides",
    "saves",
)

"""Entity presets: the stats categories of each document type and the page tables they come from."""

from __future__ import annotations

# The eleven player stats categories, in document order.
PLAYER_CATEGORIES = [
    "std", "shooting", "passing", "pass_type", "goal_shot_creation", "defensive",
    "possession", "playing_time", "miscellaneous", "goalkeeping", "adv_goalkeeping",
]
# The six club stats categories, in document order.
CLUB_CATEGORIES = ["std", "shooting", "passing", "goal_shot_creation", "playing_time", "scores_fixture"]
# The seven league stats categories, in document order.
LEAGUE_CATEGORIES = [
    "std", "shooting", "passing", "goal_shot_creation", "playing_time", "goalkeeping", "player_stats",
]

CATEGORIES = {"player": PLAYER_CATEGORIES, "club": CLUB_CATEGORIES, "league": LEAGUE_CATEGORIES}

# Player page table ids, one per category.
PLAYER_TABLE_IDS = {
    "std": "stats_standard_dom_lg",
    "shooting": "stats_shooting_dom_lg",
    "passing": "stats_passing_dom_lg",
    "pass_type": "stats_passing_types_dom_lg",
    "goal_shot_creation": "stats_gca_dom_lg",
    "defensive": "stats_defense_dom_lg",
    "possession": "stats_possession_dom_lg",
    "playing_time": "stats_playing_time_dom_lg",
    "miscellaneous": "stats_misc_dom_lg",
    "goalkeeping": "stats_keeper_dom_lg",
    "adv_goalkeeping": "stats_keeper_adv_dom_lg",
}

# Club page table ids as patterns: '<prefix>_<competition digits>', plus the fixture list.
CLUB_TABLE_PATTERNS = {
    "std": r"^stats_standard_[0-9]+$",
    "shooting": r"^stats_shooting_[0-9]+$",
    "passing": r"^stats_passing_[0-9]+$",
    "goal_shot_creation": r"^stats_gca_[0-9]+$",
    "playing_time": r"^stats_playing_time_[0-9]+$",
    "scores_fixture": r"^matchlogs_for$",
}

# League page table ids, one per category.
LEAGUE_TABLE_IDS = {
    "std": "stats_squads_standard_for",
    "shooting": "stats_squads_shooting_for",
    "passing": "stats_squads_passing_for",
    "goal_shot_creation": "stats_squads_gca_for",
    "playing_time": "stats_squads_playing_time_for",
    "goalkeeping": "stats_squads_keeper_for",
    "player_stats": "stats_standard",
}

# Info fields of each document type, in document order.
PLAYER_INFO_FIELDS = [
    "ShortName", "FullName", "Position", "Height", "Weight", "Footed", "DOB", "Nationality", "Club",
]
INFO_FIELDS = {"player": PLAYER_INFO_FIELDS, "club": ["ClubName"], "league": ["LeagueName"]}

# Row classes that mark a repeated header row inside a table body.
HEADER_ROW_CLASSES = ["thead", "over_header thead"]

# Path patterns of the page kinds.
PLAYER_PAGE_RE = r"^/en/players/[^/]+/[^/]+$"
CLUB_PAGE_RE = r"^/en/squads/[^/]+/([^/]+/)?[^/]+-Stats$"
LEAGUE_PAGE_RE = r"^/en/comps/[^/]+/([^/]+/)?[^/]+-Stats$"

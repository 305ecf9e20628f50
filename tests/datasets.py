"""Test input tables. All teams, people, results and data quality issues are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from touchline.model.vocabulary import MATCH_STATISTICS

KICK_OFF = datetime(2026, 3, 8, 1, 59, 30)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dicts keyed by the whitespace-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def csv_text(rows: Sequence[Sequence], **csv_options) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **csv_options).writerows(rows)
    return buffer.getvalue()


def make_source_file(path: str, text: str | None) -> dict:
    """Build a ``source_files`` record from a path of the form ``<source>/<table>/<name>``."""
    source_tag, raw_table, _ = path.split("/", 2)
    return {
        "file_path": path,
        "source_tag": source_tag,
        "raw_table": raw_table,
        "csv_text": text,
    }


def make_golden_tables() -> dict[str, list[dict]]:
    """Build a six-match dataset small enough to compute expected results by hand.

    West and East Aland merged into Aland and once played each other. Zora was renamed Cora. The
    current source spells Quelmora differently, and Jorda is a new team. Tala has no men's team.
    """
    mens_cup = "1974 Men's Cup"
    womens_cup = "1991 Women's Cup"
    return {
        "team_aliases": make_records(
            "source_name canonical_name",
            ("West Aland", "Aland"),
            ("East Aland", "Aland"),
            ("Zora", "Cora"),
            ("FR Quelmora", "Quelmora"),
        ),
        "team_lists": make_records(
            "source_tag team_id team_name confederation_name mens_team",
            ("history", 1, "Aland", "North", 1),
            ("history", 2, "West Aland", "Far North", 1),
            ("history", 3, "East Aland", "East", 1),
            ("history", 4, "Zora", "South", 1),
            ("history", 5, "Quelmora", "North", 1),
            ("history", 6, "Tala", "South", 0),
            ("current", 1, "Aland", "N", None),
            ("current", 2, "FR Quelmora", "N", None),
            ("current", 3, "Cora", "S", None),
            ("current", 4, "Jorda", "S", None),
        ),
        "hist_tournaments": make_records(
            "tournament_id tournament_name edition_year winner",
            ("T1", mens_cup, 1974, "West Aland"),
            ("T2", womens_cup, 1991, "Aland"),
        ),
        "hist_matches": make_records(
            "match_id tournament_id tournament_name stage_name home_team_name away_team_name "
            "home_team_score away_team_score penalty_shootout",
            ("1", "T1", mens_cup, "group stage", "West Aland", "Zora", 2, 0, 0),
            ("H2", "T1", mens_cup, "group stage", "East Aland", "West Aland", 1, 0, 0),
            ("H3", "T1", mens_cup, "final", "Quelmora", "West Aland", 1, 1, 1),
            ("H4", "T2", womens_cup, "group stage", "Aland", "Tala", 1, 0, 0),
        ),
        "hist_goals": make_records(
            "match_id team_name given_name family_name minute_regulation own_goal penalty",
            ("1", "West Aland", "Ben", "Ort", 10, 0, 0),
            ("1", "West Aland", "Ben", "Ort", 50, 0, 1),
            ("H2", "East Aland", "Jon", "Spar", 77, 0, 0),
            ("H3", "Quelmora", "Ben", "Ort", 20, 1, 0),
            ("H3", "West Aland", None, "Solo", 90, 0, 0),
            ("H4", "Aland", "Ida", "Mor", 5, 0, 0),
        ),
        "hist_bookings": make_records(
            "match_id team_name yellow_card second_yellow_card sending_off",
            ("1", "Zora", 1, 0, 0),
            ("1", "Zora", 0, 1, 1),
            ("H2", "East Aland", 0, 1, 0),
            ("H3", "Quelmora", 0, 0, 0),
            ("H4", "Aland", 1, 0, 0),
        ),
        "cur_lookups": make_records(
            "list_name entry_id entry_name",
            ("stages", 1, "Group Stage"),
            ("stages", 2, "Final"),
            ("referees", 1, "Ria Tell"),
        ),
        "cur_players": make_records(
            "player_id team_id player_name",
            (1, 1, "Kai Hav"),
            (2, 2, "Ard Gul"),
            (3, 99, "No Squad"),
        ),
        "cur_matches": make_records(
            "match_id match_date stage_id home_team_id away_team_id home_score away_score "
            "home_penalty_score away_penalty_score referee_id player_of_the_match_id",
            (1, "2026-07-19", 2, 1, 2, 1, 1, 0, 1, 1, 2),
            (2, "2026-06-12", 1, 3, 4, 0, 1, None, None, 7, 3),
        ),
        "cur_team_stats": make_records(
            "match_id team_id possession_pct total_shots",
            (1, 1, 60.0, 10),
            (1, 2, 40.0, 6),
        ),
        "cur_events": make_records(
            "event_id match_id minute_text event_type team_id player_id",
            (1, 1, "45+3", "Goal", 1, 1),
            (2, 1, "46", "Goal", 2, 3),
            (3, 1, "46", "Assist", 2, 2),
            (4, 1, "120", "Penalty Shootout Goal", 2, 2),
            (5, 2, "30", "Yellow Card", 3, None),
            (6, 2, "60", "Red Card", 3, 3),
            (7, 2, "61", "VAR Review", 3, None),
            (8, 2, "90+3", "Goal", 4, 77),
        ),
        "source_files": [
            make_source_file(
                "history/confederations/0.csv",
                "confederation_id,confederation_name\n007,North\n7,South\n7,Deep South\n,None\n",
            ),
            make_source_file(
                "history/award_winners/0.csv",
                "tournament_id,award_name,given_name,family_name,team_name\n"
                "T1,Boot,Ben,Ort,West Aland\nT2,Boot,Ida,Mor,Aland\n",
            ),
            make_source_file(
                "manual/awards/0.csv",
                "award_name,player_name,team_name\nBoot,Kai Hav,Aland\nOrb,Ard Gul,FR Quelmora\n",
            ),
        ],
    }


def make_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables mixing nulls, ties, duplicates and unmatched keys."""
    rng = random.Random(seed)

    def sample_or_null(values: Sequence) -> object:
        return None if rng.random() < 0.1 else rng.choice(values)

    def make_table(
        keys: Sequence[dict], add_duplicates: bool = True, **domains: Sequence
    ) -> list[dict]:
        rows = [
            {name: sample_or_null(values) for name, values in domains.items()} | key
            for key in keys
        ]
        rows += rng.sample(rows, len(rows) // 5) if add_duplicates else []
        rng.shuffle(rows)
        return rows

    def make_keys(column: str, values: Sequence, **constants) -> list[dict]:
        return [{column: value, **constants} for value in values]

    teams = ["A", "a", "A ", "B", "C", "D", "E", "F"]
    teams += ["É", "E\u0301", "", "😀", "\uffee", "FR Quelmora"]
    people = ["Al", "Bo", "", " ", "Zoë"]
    tournament_ids = ["T1", "T2", "T3", "T4", "T5", "T6", "WC-2026"]
    tournament_names = [
        "Men's Cup",
        "MEN'S CUP",
        "Men's Cup",
        "Tournament",
        "Women's Cup",
        "Cup",
    ]
    dates = [
        "1974-06-17",
        "2026-06-12",
        "2026-06-27",
        "2026-06-28",
        "2026-07-01",
        "2026",
        "",
    ]
    dates += [
        "2026-02-30",
        "2026-6-1",
        " 2026-06-12",
        "2026-06-12\n",
        "2026-06-12T00:00",
    ]
    minutes = [
        "1",
        "46",
        "45+3",
        "90+",
        "90+3+1",
        "45 + 2",
        "07",
        "+3",
        "HT",
        "90+x",
        "",
        "90+ ",
    ]
    minutes += ["90++3", "1234567890", "12.5", "-1", "٤٥", "5\n"]
    event_types = [
        "Goal",
        "Goal",
        "Assist",
        "Assist",
        "Penalty Shootout Goal",
        "Yellow Card",
    ]
    event_types += ["Red Card", "VAR Review", "goal"]
    hist_match_ids = [f"H{i}" for i in range(50)] + ["1", "2", "3", "03"]
    flags = [0, 1, 1, 2]
    small_ints = range(4)
    places = ["X", "x", "Y"]
    names = ["Group Stage", "group stage", "Final", "Arena"]
    timestamps = [
        KICK_OFF + timedelta(seconds=s) for s in (0, 1, 29, 30, 30.000001, 60, 61, 4000)
    ]
    event_domains = {
        "match_id": [*hist_match_ids, "unknown"],
        "team_name": teams,
        "given_name": people,
        "family_name": people,
        "minute_regulation": small_ints,
    }

    def make_award_file(index: int) -> dict:
        domains = {
            "tournament_id": tournament_ids,
            "award_name": ["Boot", 'The "Orb", gold', "NA"],
        }
        domains |= {"given_name": people, "family_name": people, "team_name": teams}
        header = rng.sample(list(domains), len(domains))
        rows = [
            [row[name] for name in header] for row in make_table([{}] * 12, **domains)
        ]
        return make_source_file(
            f"history/award_winners/{index}.csv", csv_text([header, *rows])
        )

    manual_awards = [("team_name", "award_name"), *((team, "Orb") for team in teams)]
    return {
        "team_aliases": [
            {"source_name": name, "canonical_name": rng.choice([*teams, "Gone"])}
            for name in [*rng.sample(teams, 6), "Unused"]
        ],
        "team_lists": make_table(
            make_keys("team_id", range(14), source_tag="history")
            + make_keys("team_id", range(9), source_tag="current")
            + make_keys("team_id", range(9, 11), source_tag="other"),
            team_name=teams,
            confederation_name=["ACFU", "Amber Coast Football Union", "BRC", ""],
            mens_team=flags,
            team_code=places,
            group_letter=["A", "B"],
            elo_rating=small_ints,
            ranking_pre_tournament=small_ints,
            manager_name=people,
        ),
        "hist_tournaments": make_table(
            make_keys("tournament_id", tournament_ids),
            add_duplicates=False,
            tournament_name=tournament_names,
            edition_year=[1966, 1974, 2026],
            start_date=dates,
            end_date=dates,
            host_country=places,
            winner=teams,
            count_teams=small_ints,
        ),
        "hist_matches": make_table(
            make_keys("match_id", hist_match_ids),
            tournament_id=[*tournament_ids, "unknown"],
            tournament_name=tournament_names,
            match_date=dates,
            stage_name=names,
            knockout_stage=flags,
            stadium_name=names,
            city_name=places,
            country_name=places,
            home_team_name=teams,
            away_team_name=teams,
            home_team_score=small_ints,
            away_team_score=small_ints,
            extra_time=flags,
            penalty_shootout=flags,
        ),
        "hist_goals": make_table(
            [{}] * 150, **event_domains, own_goal=[0, 0, 1], penalty=flags
        ),
        "hist_bookings": make_table(
            [{}] * 150,
            **event_domains,
            yellow_card=flags,
            second_yellow_card=small_ints,
            red_card=small_ints,
            sending_off=small_ints,
        ),
        "cur_lookups": make_table(
            [
                key
                for name in ("venues", "referees", "stages")
                for key in make_keys("entry_id", range(7), list_name=name)
            ],
            entry_name=names,
            city=places,
            country=places,
            capacity=small_ints,
            latitude=[-1.5, 2.25],
            longitude=[0.0, 7.125],
            elevation_meters=small_ints,
            is_knockout=[True, False],
            avg_cards_per_game=[1.5, 4.0, float("nan")],
        ),
        "cur_players": make_table(
            make_keys("player_id", range(40)),
            add_duplicates=False,
            team_id=range(10),
            player_name=people,
            player_position=["GK", "FWD", "?"],
            club_team=places,
            market_value_eur=[0, 5, 5, 10**12],
            caps=small_ints,
            date_of_birth=dates,
            height_cm=small_ints,
            goals=small_ints,
        ),
        "cur_matches": make_table(
            make_keys("match_id", [*range(-1, 30), 2**40]),
            add_duplicates=False,
            match_date=dates,
            stage_id=range(8),
            venue_id=range(8),
            home_team_id=range(10),
            away_team_id=range(10),
            home_score=small_ints,
            away_score=small_ints,
            home_penalty_score=[None, None, 0, 3],
            away_penalty_score=[None, 4],
            home_xg=[0.0, 0.5, 2.25],
            away_xg=[0.0, 1.5] * 8 + [float("nan")],
            status=["Completed", ""],
            result_type=["Regular", "Penalties "],
            referee_id=range(8),
            player_of_the_match_id=range(42),
        ),
        "cur_team_stats": make_table(
            [{}] * 150,
            match_id=range(-2, 12),
            team_id=range(10),
            player_of_the_match=people,
            data_source=["feed", ""],
            last_updated=timestamps[:2],
            **dict.fromkeys(MATCH_STATISTICS, small_ints)
            | {"possession_pct": [40.5, 59.5]},
        ),
        "cur_events": make_table(
            make_keys("event_id", range(400)),
            match_id=[-2, 1, 2, 3, 2**40],
            minute_text=minutes,
            event_type=event_types,
            team_id=range(10),
            player_id=range(42),
            occurred_at=timestamps,
        ),
        "source_files": [
            *(make_award_file(i) for i in range(3)),
            make_source_file(
                "history/award_winners/cut.csv", 'tournament_id,team_name\nT1,"A'
            ),
            make_source_file(
                "history/award_winners/wide.csv", "tournament_id\nT1\nT1,A\n"
            ),
            make_source_file("history/qualified_teams/failed.csv", None),
            make_source_file("history/groups/blank.csv", "\r\n\n"),
            make_source_file("history/groups/header_only.csv", "group_name"),
            make_source_file("manual/awards/0.csv", "\ufeff" + csv_text(manual_awards)),
            make_source_file(
                "history/confederations/0.csv",
                "confederation_code,confederation_id,confederation_name\nb,1,\na,1,N\nc,01,N\n,,x",
            ),
            make_source_file(
                "history/substitutions/0.csv",
                "key_id,match_date,team_name,coming_on,extra\n"
                '+1,1974-06-17,"two\r\nlines", 1,1e3\n\n99999999999999999999,1974,"",-0,.5\n3\n',
            ),
        ],
    }

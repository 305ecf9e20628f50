"""End-to-end CLI tests, from synthetic source CSV files to a report."""

from __future__ import annotations

import json

import pytest

from tests.support import assert_rows
from touchline import cli
from touchline.model.settings import ModelSettings

FILES = {
    "history": {
        "tournaments": "tournament_id,tournament_name,year,winner\nT1,Men's Cup,1974,Old Aland\n",
        "teams": "team_id,team_name,mens_team\nT-01,Old Aland,1\nT-02,Cora,1\n",
        "matches": (
            "match_id,tournament_id,tournament_name,home_team_name,away_team_name,"
            "home_team_score,away_team_score\nM1,T1,Men's Cup,Old Aland,Cora,1,0\n"
        ),
        "goals": "match_id,team_name,given_name,family_name,own_goal\nM1,Old Aland,Ben,Ort,0\n",
        "bookings": "match_id,team_name,yellow_card\nM1,Cora,1\n",
        "managers": 'family_name,notes\nSchon,"two\nlines"\n',
        "qualified_teams": None,
        "groups": "",
    },
    "current": {
        "teams": "team_id,team_name,confederation,code\n1,Aland,N,ALA\n2,Jorda,S,JOR\n",
        "venues": 'venue_id,stadium_name,city,capacity\n1,"The\nArena",Port,500\n',
        "tournament_stages": "stage_id,stage_name,is_knockout\n1,Final,True\n",
        "referees": "referee_id,name,avg_cards_per_game\n1,Ria Tell,3.5\n",
        "matches": (
            "match_id,date,stage_id,venue_id,home_team_id,away_team_id,home_score,away_score,"
            "home_penalty_score,referee_id\n1,2030-07-19,1,1,2,1,1,1,4.0,1\n"
        ),
        "match_events": (
            "event_id,match_id,minute,event_type,team_id,player_id\n1,1,90+3,Goal,1,5\n"
        ),
        "match_team_stats": "match_id,team_id,possession_pct\n1,1,55.5\n",
        "squads_and_players": "player_id,team_id,player_name,position\n5,1,Kai Hav,FWD\n",
    },
    "manual": {
        "team_aliases": "source_name,canonical_name\nOld Aland,Aland\n",
        "awards": "award_name,player_name,team_name\nBoot,Kai Hav,Aland\n",
    },
}

EDITION = {
    "tournament_id": "C-2030",
    "tournament_name": "2030 Cup",
    "edition_year": 2030,
    "start_date": "2030-06-11",
    "end_date": "2030-07-19",
    "host_country": "Jorda",
    "winner": "Jorda",
    "count_teams": 2,
}


def write_manifest(base_dir):
    manifest = {}
    for source, tables in FILES.items():
        (base_dir / source).mkdir()
        manifest[source] = {"folder": str(base_dir / source), "tables": list(tables)}
        for table, text in tables.items():
            if text is not None:
                (base_dir / source / f"{table}.csv").write_text(text)
    manifest["current"] |= {"renames": {"code": "team_code"}}
    (base_dir / "manifest.json").write_text(json.dumps(manifest))
    return str(base_dir / "manifest.json")


def test_query_accepts_options_and_writes_output(spark, golden_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "total_wins",
            "--input",
            golden_dir,
            "--by",
            "source_tag",
            "--output",
            output_dir,
        ]
    )
    assert_rows(spark.read.parquet(output_dir), [("history", 2), ("current", 1)])


def test_measure_accepts_multiple_filters(spark, golden_dir):
    filters = [
        "--filter",
        "edition_year",
        "1974",
        "--filter",
        "team_name",
        "Cora",
        "Jorda",
    ]
    argv = ["total_losses", "--input", golden_dir, "--by", "team_name", *filters]
    assert_rows(
        cli.run_command(spark, cli.build_parser().parse_args(argv)), [("Cora", 1)]
    )


def test_job_exits_with_clear_error_when_upstream_layers_are_missing(
    spark, golden_dir, tmp_path
):
    with pytest.raises(SystemExit, match="Build the earlier layers first"):
        cli.main(
            [
                "build_awards_bookings",
                "--input",
                golden_dir,
                "--warehouse",
                str(tmp_path),
            ]
        )


def test_settings_round_trip_through_json_and_default_missing_fields():
    settings = ModelSettings(merge_former_names=False)
    assert ModelSettings.from_json(settings.to_json()) == settings
    assert ModelSettings.from_json('{"merge_former_names": false}') == settings

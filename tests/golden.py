"""A tiny hand-built league with thresholds, NULLs, orphans and merged names.

The teams, players and scores are made up for the tests.  Columns not
given are NULL; every table has its full declared schema.
"""

from __future__ import annotations

import datetime as dt

from crease.sources.schemas import APPEARANCE_SCHEMA, DELIVERY_SCHEMA, MATCH_SCHEMA, PLAYER_SCHEMA


def frame(spark, schema, columns, rows):
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def D(s):
    return dt.date.fromisoformat(s) if s else None


def matches(spark):
    cols = ["match_sk", "match_id", "team1", "team2", "match_date", "season_year", "venue_name",
            "toss_winner", "match_winner", "toss_name", "win_margin"]
    rows = [
        (1, 1, "A", "B", D("2016-04-09"), 2016, "North", "A", "A", "bat", 100),
        (2, 2, "A", "B", D("2016-02-29"), 2016, "North", "B", "B", "field", 50),
        (3, 3, "B", "A", D("2017-12-31"), 2017, "South", "B", None, "bat", None),
        (4, 4, "A", "B", None, 2017, "South", "A", "B", None, 49),
        (5, 5, "B", "A", D("2017-05-01"), 2017, "East", "B", "B", "field", 99),
    ]
    return frame(spark, MATCH_SCHEMA, cols, rows)


def players(spark):
    cols = ["player_sk", "player_id", "player_name", "batting_hand", "bowling_skill"]
    rows = [
        (1, 1, "Al Ray", "Left-hand bat", None),
        (2, 2, "AL-RAY", "left-hand bat", "Spin"),
        (3, 3, "Zoë Kim", None, "Pace"),
        (4, 4, "Bo 2", "Right-hand bat", "Pace"),
    ]
    return frame(spark, PLAYER_SCHEMA, cols, rows)


def appearances(spark):
    cols = ["player_match_sk", "match_id", "player_id", "player_team", "season_year", "age_as_on_match"]
    rows = [
        (1, 1, 1, "A", 2016, 35),
        (2, 1, 2, "A", 2016, 34),
        (3, 1, 3, "B", 2016, None),
        (4, 2, 2, "A", 2016, 34),
        (5, 2, 4, "B", 2016, 36),
        (6, 3, 1, "A", 2017, 36),
        (7, 3, 3, "B", 2017, 20),
    ]
    return frame(spark, APPEARANCE_SCHEMA, cols, rows)


DELIVERY_COLUMNS = ["match_id", "innings_no", "over_id", "ball_id", "striker", "bowler", "runs_scored",
                    "extra_runs", "wides", "noballs", "bowler_wicket"]

# Striker 9 in match 2 is an orphan: no appearance row.
DELIVERY_ROWS = [
    (1, 1, 1, 1, 1, 3, 1, 0, 0, 0, False),
    (1, 1, 1, 2, 2, 3, 6, 0, 0, 0, False),
    (1, 1, 1, 3, 2, 3, 4, 1, 0, 1, False),
    (1, 1, 6, 1, 2, 3, 0, 0, 0, 0, True),
    (1, 1, 7, 1, 1, 3, 6, 1, 0, 0, None),
    (1, 2, 1, 1, 3, 2, 2, 0, 0, 0, None),
    (1, 2, 1, 2, 3, 2, 0, 1, 1, 0, False),
    (2, 1, 1, 1, 4, 2, 4, 0, 0, 0, False),
    (2, 1, 2, 1, 9, 2, 3, 0, 0, 0, False),
    (3, 1, 1, 1, 1, 3, None, 0, 0, 0, False),
    (3, 1, 1, 2, 1, 3, 2, 0, None, 0, False),
]


def deliveries(spark):
    rows = [r + (i,) for i, r in enumerate(DELIVERY_ROWS, start=1)]
    # ``season`` carries the input position so tests can read rows back in order.
    return frame(spark, DELIVERY_SCHEMA, DELIVERY_COLUMNS + ["season"], rows)

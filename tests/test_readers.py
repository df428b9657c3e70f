"""CSV readers: round trips of the full schemas and malformed cells."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

from crease.sources import csv as readers
from crease.sources.schemas import APPEARANCE_SCHEMA, DELIVERY_SCHEMA, MATCH_SCHEMA, PLAYER_SCHEMA, TEAM_SCHEMA
from crease.sources.tables import read_table
from tests.compare import rows_of_spark


def export(df, path):
    df.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(path)


def write_text(lines):
    folder = tempfile.mkdtemp(prefix="crease-csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_round_trip_of_all_four_tables(spark, data_root):
    odd = f"{data_root}/odd"
    for table, reader, schema in [
        ("ball_by_ball", readers.read_deliveries, DELIVERY_SCHEMA),
        ("matches", readers.read_matches, MATCH_SCHEMA),
        ("player_match", readers.read_appearances, APPEARANCE_SCHEMA),
        ("players", readers.read_players, PLAYER_SCHEMA),
        ("teams", readers.read_teams, TEAM_SCHEMA),
    ]:
        original = read_table(spark, odd, table)
        folder = os.path.join(tempfile.mkdtemp(prefix="crease-rt-"), table)
        export(original, folder)
        back = reader(spark, folder)
        assert back.schema == schema
        assert sorted(rows_of_spark(back), key=repr) == sorted(rows_of_spark(original), key=repr)


def test_header_is_ignored_and_bad_cells_become_null(spark):
    # Made-up players export with a wrong header and malformed cells.
    folder = write_text(
        [
            "a,b,c,d,e,f,g",
            "1,10,Al Ray,2008-04-18,Left-hand bat,NULL,",
            "2,11,,4/18/2008,N/A,Spin,X",
            "x,12,Bo,20080418,,,",
        ]
    )
    rows = readers.read_players(spark, folder).orderBy("player_id").collect()
    assert [r.player_sk for r in rows] == [1, 2, None]
    assert rows[0].dob.isoformat() == "2008-04-18" and rows[1].dob is None and rows[2].dob is None
    assert rows[0].bowling_skill == "NULL"
    assert rows[1].player_name is None and rows[1].batting_hand == "N/A"


def test_strict_reader_nulls_bad_booleans_and_long_decimals(spark):
    cells = ["1", "2" * 21, "3", "4", "n", "", "", "", "", "", "", "", "2016", "1", "30", "TRUE"] + [""] * 6
    folder = write_text([",".join(f"h{i}" for i in range(22)), ",".join(cells)])
    row = readers.read_appearances(spark, folder).collect()[0]
    assert row.playermatch_key is None
    assert row.is_manofthematch is None and row.isplayers_team_won is True


def test_lenient_reader_keeps_rows_and_converts_per_cell(spark):
    # Made-up delivery export: every cell may hold free text.
    names = DELIVERY_SCHEMA.fieldNames()
    good = ["7", " 3 ", "2", "1", "Team A", "NULL", "4", "wides", "six", "0", "1", "0", "0", "0", "0", "0",
            "null", "TRUE", "0", "1", "false", "maybe", "", "", "", "", "True", " 2016-04-09 ", "2016",
            "101", "102", "103", "", "", "", "", "", "", "", "", "", "", "", "", "", "1", "", "9/4/2016"]
    assert len(good) == len(names)
    folder = write_text([",".join(names), ",".join(good), ",".join(["junk"] * len(names))])
    rows = readers.lenient_delivery_reader(spark, folder).collect()
    assert len(rows) == 2
    first = next(r for r in rows if r.match_id == 7)
    assert first.over_id == 3 and first.runs_scored is None and first.team_bowling is None
    assert first.out_type is None and first.caught is True and first.bowled is False
    assert first.run_out is True and first.lbw is False and first.retired_hurt is None
    assert first.match_date.isoformat() == "2016-04-09" and first.matchdatesk is None
    assert first.keeper_catch is True
    junk = next(r for r in rows if r.match_id is None)
    assert junk.team_batting == "junk" and junk.over_id is None and junk.caught is None


def test_lenient_reader_takes_only_values_as_written(spark):
    # Made-up cells: blanks other than spaces, and words that a cast would take for a boolean.
    cells = ["7", "\t8", "9\t", " +10 ", " ", " null ", "1.5", "", "12 3", "-4", "1e3"] + [""] * 6
    cells += [" TRUE ", "yes", "t", "1 ", "\ttrue", "fAlSe", "no", "00", "", "", "2016-4-09", "2016"] + [""] * 18 + [" 2016-02-29 "]
    folder = write_text([",".join(DELIVERY_SCHEMA.fieldNames()), ",".join(cells)])
    row = readers.lenient_delivery_reader(spark, folder).collect()[0]
    assert [row[i] for i in range(11)] == [7, None, None, 10, " ", None, None, None, None, -4, None]
    assert [row[i] for i in range(17, 25)] == [True, None, None, True, None, False, None, None]
    assert row.match_date is None and row.season == 2016 and row.matchdatesk.isoformat() == "2016-02-29"


def test_lenient_reader_is_compiled(spark):
    """The JVM only interprets methods of more than 8,000 bytes."""
    folder = write_text([",".join(DELIVERY_SCHEMA.fieldNames())])
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        readers.lenient_delivery_reader(spark, folder).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) <= 8000


def test_lenient_reader_equals_table_for_clean_export(spark, small_dir):
    original = read_table(spark, small_dir, "ball_by_ball")
    folder = os.path.join(tempfile.mkdtemp(prefix="crease-len-"), "b")
    export(original, folder)
    back = readers.lenient_delivery_reader(spark, folder)
    assert back.schema == DELIVERY_SCHEMA
    assert sorted(rows_of_spark(back), key=repr) == sorted(rows_of_spark(original), key=repr)

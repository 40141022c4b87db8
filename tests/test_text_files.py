"""The similarity job run on text files by path; all lines are made up for the tests."""

from __future__ import annotations

import pathlib

import pytest

from corate.__main__ import main
from corate.operators import ranking
from corate.plans import jobs
from corate.sources import catalog_lines, neighbor_text, stages, text_files

MOVIES, USERS = 8, 60


def write_inputs(folder: pathlib.Path, layout: str) -> tuple[str, str]:
    """Every user rates every movie much alike; movie 3 stands twice in the catalog, the last line counts."""
    colon = layout == "colon"
    sep, bar, end = ("::", "::", b"\r\n") if colon else ("\t", "|", b"\n")
    ratings = [sep.join(map(str, (u, m, 3 + (u + m * u) % 3, 1500000000)))
               for u in range(1, USERS + 1) for m in range(1, MOVIES + 1)]
    catalog = ["3" + bar + "Old title" + bar + "x"] + [f"{m}{bar}Café {m}{bar}x" for m in range(1, MOVIES)]
    (folder / "ratings.csv").write_bytes(end.join(line.encode() for line in [*ratings, "short", "x" + sep + "1" + sep + "2"]))
    (folder / "catalog.csv").write_bytes(end.join(line.encode("latin-1") for line in catalog))
    return str(folder / "ratings.csv"), str(folder / "catalog.csv")


def expected_lines() -> list[str]:
    """Brute force over the same made-up ratings."""
    rated = {m: [3 + (u + m * u) % 3 for u in range(1, USERS + 1)] for m in range(1, MOVIES + 1)}
    title = {m: f"Café {m}" if m < MOVIES else "Unknown" for m in rated}
    out = []
    for a in rated:
        found = []
        for b in range(a + 1, MOVIES + 1):
            dot = sum(x * y for x, y in zip(rated[a], rated[b], strict=True))
            score = dot / (sum(x * x for x in rated[a]) * sum(y * y for y in rated[b])) ** 0.5
            if score > ranking.MIN_SCORE:
                found.append((-round(score, 4), b))
        out += [f"{title[a]}\t{title[b]}\t{-s:.4f}\t{USERS}" for s, b in sorted(found)[:ranking.TOP_N]]
    return sorted(out)


@pytest.mark.parametrize("layout", ["colon", "tab"])
def test_command_line_writes_and_refuses(spark, tmp_path, layout):
    ratings, catalog = write_inputs(tmp_path, layout)
    output = tmp_path / "new" / "neighbors"
    command = ["text_files", ratings, catalog, str(output), "--layout", layout]
    main(command)
    parts = [p.read_text(encoding="utf-8").splitlines() for p in output.glob("part-*")]
    expected = expected_lines()
    assert len(expected) >= 12
    assert sorted(line for part in parts for line in part) == expected
    assert len(parts) <= neighbor_text.NUM_FILES
    titles = [{line.split("\t")[0] for line in part} for part in parts]
    assert sum(map(len, titles)) == len(set().union(*titles))
    with pytest.raises(FileExistsError):
        main(command)
    main([*command, "--resume"])


@pytest.mark.parametrize("finished", [0, 1, 2, 3])
def test_resume_after_a_stop(spark, tmp_path, finished):
    """Stopped after each step; after the third the text is written but not yet in its place."""
    ratings, catalog = write_inputs(tmp_path, "colon")
    output = str(tmp_path / "neighbors")
    if finished:
        jobs.run_similarity_job(spark, text_files.read_rating_lines(spark, ratings),
                                text_files.read_catalog_lines(spark, catalog), f"{output}-steps", last_step=finished)
    before = stages.child_folders(spark, f"{output}-steps/histories")
    found = jobs.similarity_job_on_files(spark, ratings, catalog, output, resume=True)
    assert sorted(r.line for r in found.collect()) == expected_lines()
    if finished:
        assert stages.child_folders(spark, f"{output}-steps/histories") == before


def test_catalog_order_over_many_splits(spark, tmp_path):
    """The line furthest down wins though the file is read in many pieces; its bytes stay."""
    lines = [f"{i % 50}::é{i}".encode("latin-1") for i in range(5000)]
    (tmp_path / "movies.dat").write_bytes(b"\r".join(lines))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        read = text_files.read_catalog_lines(spark, str(tmp_path / "movies.dat"))
        assert read.rdd.getNumPartitions() > 5
        found = {r.movie_id: r.title for r in catalog_lines.read_catalog(read).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert found == {i % 50: f"é{i}" for i in range(4950, 5000)}

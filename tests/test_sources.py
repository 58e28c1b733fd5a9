"""Source rules on small made-up tables, including odd rows."""

import datetime as dt
import os
import tempfile

import pytest
from exprlab.sources import quant as quant_src, text, wide


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


RUNS = [("R1", ts(1), True), ("R2", ts(5), None), ("R3", ts(9), False), ("R4", ts(7), True)]
# (run, sample, gene, tpm, read_count, loaded_at); invented rows exercising every rule.
QUANT = [
    ("R1", "A", "g1", 5.0, 10, ts(2)),      # superseded by R2 for sample A
    ("R2", "A", "g1", 7.0, 12, ts(6)),
    ("R2", "A", "g2", 0.0, 0, ts(6)),       # zero: not stored
    ("R2", "A", "g3", float("nan"), 3, ts(6)),  # missing value
    ("R2", "A", "g4", 1.0, 2, ts(6)),       # stale: reloaded later
    ("R2", "A", "g4", 2.0, 4, ts(8)),
    ("R2", "A", "g4", 2.0, 4, ts(8)),       # exact repeat
    ("R3", "A", "g1", 9.0, 9, ts(10)),      # failed run
    ("RX", "A", "g1", 9.0, 9, ts(10)),      # unknown run
    ("R1", "B", "g1", 3.0, 3, ts(2)),
    ("R4", "B", "g1", 4.0, 4, ts(8)),       # later passing run wins for B
    ("R4", "B", "g2", 0.0, 0, ts(8)),       # all other values zero
]


@pytest.fixture(scope="module")
def tables(spark):
    runs = spark.createDataFrame(RUNS, "run_id string, started_at timestamp, qc_pass boolean")
    quant = spark.createDataFrame(QUANT, "run_id string, sample_id string, gene_id string, tpm double, "
                                         "read_count bigint, loaded_at timestamp")
    return quant, runs


def test_matrix_rules(tables):
    quant, runs = tables
    got = {(r["sample_id"], r["gene_id"]): (r["value"], r["run_id"])
           for r in quant_src.quant_matrix(quant, runs).collect()}
    assert got == {("A", "g1"): (7.0, "R2"), ("A", "g3"): (None, "R2"), ("A", "g4"): (2.0, "R2"),
                   ("B", "g1"): (4.0, "R4")}
    uni = {r["sample_id"]: (r["run_id"], r["n_rows"], r["n_nonzero"], r["n_missing"])
           for r in quant_src.sample_universe(quant_src.chosen_rows(quant, runs)).collect()}
    assert uni == {"A": ("R2", 4, 2, 1), "B": ("R4", 2, 1, 0)}


def test_rejects_cover_every_unused_row(tables):
    quant, runs = tables
    rej = {(r["run_id"], r["sample_id"], r["gene_id"], r["loaded_at"]): (r["reason"], r["n"])
           for r in quant_src.quant_rejects(quant, runs).collect()}
    assert rej[("R1", "A", "g1", ts(2))] == ("superseded_run", 1)
    assert rej[("R3", "A", "g1", ts(10))] == ("failed_run", 1)
    assert rej[("RX", "A", "g1", ts(10))] == ("unknown_run", 1)
    assert rej[("R2", "A", "g4", ts(6))] == ("stale_load", 1)
    assert rej[("R2", "A", "g3", ts(6))] == ("missing_value", 1)
    assert ("R2", "A", "g4", ts(8)) not in rej
    assert len(rej) == 6


def test_rows_of_a_task_do_not_grow_with_the_table(spark, tables, monkeypatch):
    quant, runs = tables
    # As text, since NaN does not equal itself.
    expected = sorted(map(str, quant_src.quant_rejects(quant, runs).collect()))
    monkeypatch.setattr(quant_src, "ROWS_PER_TASK", 2)
    assert quant_src.by_cell(quant).rdd.getNumPartitions() == -(-quant.count() // 2)
    assert sorted(map(str, quant_src.quant_rejects(quant, runs).collect())) == expected


def test_large_tables_are_dealt_without_sorting_whole_inputs():
    # The last one is too large for that: its tasks would not be bounded.
    assert [quant_src.cell_partitions(n) for n in (0, 1_000_000, 770_000_000, 2_000_000_000)] == [1, 4, 200, 500]


def test_latest_loads_are_compared_in_tasks_of_bounded_size(spark, tables, monkeypatch):
    quant, runs = tables
    expected = sorted(map(str, quant_src.chosen_rows(quant, runs).collect()))
    monkeypatch.setattr(quant_src, "ROWS_PER_TASK", 2)
    chosen = quant_src.chosen_rows(quant, runs)
    assert chosen.rdd.getNumPartitions() == -(-quant.count() // 2)
    assert sorted(map(str, chosen.collect())) == expected


def test_wide_matrix_quarantine(spark):
    cols = spark.createDataFrame([("M", 0, "s1"), ("M", 1, "s2"), ("M", 2, None), ("M", 3, "s2")],
                                 "matrix_id string, col_pos int, sample_id string")
    rows = spark.createDataFrame([
        ("M", "g1", [1.0, 2.0, 3.0, 4.0]), ("M", "g1", [1.0, 2.0, 3.0, 4.0]),   # equal repeat kept once
        ("M", "g2", [1.0, float("nan"), 0.0, 1.0]),
        ("M", "g3", [1.0, 2.0]),                                                 # short row
        ("M", "g4", [1.0, 1.0, 1.0, 1.0]), ("M", "g4", [2.0, 1.0, 1.0, 1.0]),   # conflicting repeat
    ], "matrix_id string, gene_id string, vals array<double>")
    cells, rejects = wide.matrix_cells(rows, cols)
    got = sorted((r["sample_id"], r["gene_id"], r["value"]) for r in cells.collect())
    assert got == [("s1", "g1", 1.0), ("s1", "g2", 1.0)]
    reasons = sorted(((r["gene_id"], r["col_pos"], r["reason"]) for r in rejects.collect()), key=str)
    assert reasons == sorted([(None, 1, "duplicate_sample"), (None, 2, "blank_header"),
                              (None, 3, "duplicate_sample"), ("g3", None, "bad_length"),
                              ("g4", None, "conflicting_duplicate")], key=str)


@pytest.mark.parametrize("first_cell", ["gene", "", None])
def test_text_matrix_header_variants(spark, first_cell):
    folder = tempfile.mkdtemp(prefix="tsv-")
    names = ["S01", "S.1", "S03"]
    header = names if first_cell is None else [first_cell] + names
    lines = ["\t".join(header), "g1\t1\t0\tNA", "g[a]<b>\t2.5\t3\t0"]
    path = os.path.join(folder, "matrix.tsv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    cells, samples = text.read_matrix(spark, path)
    assert [r["sample_id"] for r in samples.collect()] == names
    got = sorted((r["sample_id"], r["gene_id"], r["value"]) for r in cells.collect())
    assert got == sorted([("S01", "g1", 1.0), ("S.1", "g1", 0.0), ("S03", "g1", None),
                          ("S01", "g[a]<b>", 2.5), ("S.1", "g[a]<b>", 3.0), ("S03", "g[a]<b>", 0.0)],
                         key=str)


def test_text_matrix_rejects_duplicate_samples(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(folder, "matrix.tsv")
    with open(path, "w") as fh:
        fh.write("\tS1\tS1\ng1\t1\t2\n")
    with pytest.raises(ValueError):
        text.read_matrix(spark, path)


def test_folder_of_text_matrices(spark):
    # Made-up files: other samples and orders, with and without a corner cell, a repeated header, damaged lines.
    folder = tempfile.mkdtemp(prefix="tsv-")
    files = {"a": ["|S1|S2", "g1|1|2", "g2|NA|0", "g1|1", "g3|1|2|3"], "b": ["S4|S3", "g2|5|6", "S4|S3", "g9|7", "g1|0|8"],
             "c": ["key|S5", '"g|""4"""|1.5', "g2|"], "d": ["S6", "g1|3", "g1"], "e": []}
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines))
    found = text.read_matrix_files(spark, folder, sep="|")
    cells = {(r.sample_id, r.gene_id): r.value for r in found.cells().collect()}
    assert cells == {("S1", "g1"): 1, ("S2", "g1"): 2, ("S1", "g2"): None, ("S2", "g2"): 0, ("S4", "g2"): 5, ("S3", "g2"): 6,
                     ("S4", "g1"): 0, ("S3", "g1"): 8, ("S5", 'g|"4"'): 1.5, ("S5", "g2"): None, ("S6", "g1"): 3}
    rejects = [(os.path.basename(r.file), r.line, r.expected, r.found) for r in found.rejects().collect()]
    assert sorted(rejects) == [("a", "g1|1", 3, 2), ("a", "g3|1|2|3", 3, 4), ("b", "g9|7", 3, 2), ("d", "g1", 2, 1)]
    with pytest.raises(Exception, match="expected"):
        text.read_matrix(spark, folder, sep="|")[0].collect()


def test_written_matrices_read_back(spark):
    path = tempfile.mkdtemp(prefix="tsv-") + "/matrix"
    keys = ['g"1"', "g\t2", " g3\r", "é[<>]\\"]
    cells = spark.createDataFrame([("x", "B", k, 0.1 + i) for i, k in enumerate(keys)] + [("x", "D", keys[0], None), ("y", "A", "g", 1e-300)],
                                  "file string, sample_id string, gene_id string, value double")
    columns = spark.createDataFrame([("x", s, True) for s in "DABC"] + [("y", "A", False)], "file string, sample_id string, corner boolean")
    text.write_lines(text.matrix_lines(cells, columns), path)
    found = {r.gene_id: r.vals for r in text.read_matrix_files(spark, path).rows().collect()}
    assert found == {**{k: [0, 0.1 + i, 0, 0] for i, k in enumerate(keys)}, keys[0]: [0, 0.1, 0, None], "g": [1e-300]}


def test_metadata_reader(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "meta.csv")
    with open(path, "w") as fh:
        fh.write(",batch,status\nS01,b1,case\nS02,b1,control\n")
    meta = text.read_metadata(spark, path)
    assert sorted((r["sample_id"], r["status"]) for r in meta.collect()) == [("S01", "case"), ("S02", "control")]

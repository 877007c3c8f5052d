"""The command line runs ingest then publish on a CSV export written from the export table."""

from __future__ import annotations

from cinestat.__main__ import main
from cinestat.operators import summaries as S
from cinestat.plans import ingest
from cinestat.plans import movies as mv
from cinestat.session import read_table
from tests.compare import assert_rows_match


def test_nightly_command(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    export = read_table(spark, data_dir, "movie_rows")
    export.write.options(
        header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(str(tmp_path / "export"))
    assert main([
        "nightly",
        "--export", str(tmp_path / "export" / "*.csv"),
        "--snapshot", str(tmp_path / "snapshot"),
        "--table", "cli_db.movie",
        "--table-location", str(tmp_path / "movie"),
        "--reports", "cli_db",
        "--report-location", str(tmp_path / "reports"),
    ]) == 0
    assert spark.table("cli_db.movie").count() == export.count()
    expected = S.genre_distribution(mv.clean_movie_genres(ingest.typed_export(spark, data_dir)))
    got = spark.table("cli_db.genre_distribution")
    assert_rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], rel=1e-9)


def test_audited_nightly_command(spark, data_root, tmp_path):
    export = read_table(spark, f"{data_root}/odd", "movie_rows")
    export.write.options(header="true", escape='"').csv(str(tmp_path / "export"))
    command = ["nightly", "--audit", "--export", str(tmp_path / "export" / "*.csv"), "--snapshot", str(tmp_path / "snapshot")]
    assert main([*command, "--table", "cli_audit.movie", "--reports", "cli_audit"]) == 0
    assert spark.table("cli_audit.movie").count() == export.count()

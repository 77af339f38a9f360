"""The command line lists and runs reports by name."""

from imobi import cli


def test_available_covers_reports_jobs_and_streams():
    names = cli.available()
    for name in ("price_by_location", "job_price_summary", "run_all_reports",
                 "stream_current_listings", "listing_export_load", "filter_between"):
        assert name in names
    assert all(callable(fn) for fn in names.values())


def test_list_prints_every_name(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "job_location_price_extremes" in out and "time_on_market" in out


def test_unknown_name_is_refused(capsys):
    assert cli.main(["run", "no_such_report", "--data", "/nowhere"]) == 2


def test_run_shows_rows(spark, sf001, capsys):
    assert cli.main(["run", "price_summary", "--data", sf001, "--show", "5"]) == 0
    assert "mean_price" in capsys.readouterr().out

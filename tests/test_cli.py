"""The command line lists the queries and runs one."""

from logtide import cli


def test_lists_every_plan_query(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("daily_course_clicks", "word_counts", "filter_blocklist", "increment_counters"):
        assert name in out
    assert "click_table" not in out


def test_available_queries_take_spark_and_folder():
    import inspect

    for name, fn in cli.available_queries().items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "tables_dir"], name

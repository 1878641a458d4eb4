from tallystar.plans import full_load
from tallystar.plans.full_load import LoadOptions, load_warehouse


def test_sales_files_are_parsed_only_when_their_load_step_runs(
    warehouse, inputs, monkeypatch
):
    read_calls = []
    read_entries = full_load.read_entries

    def spy_read_entries(files):
        read_calls.append(files)
        return read_entries(files)

    monkeypatch.setattr(full_load, "read_entries", spy_read_entries)
    skip_options = {"skip_erp": True, "skip_rates": True}
    load_warehouse(
        warehouse, inputs, LoadOptions(stop_after="dimensions", **skip_options)
    )
    assert not read_calls
    report = load_warehouse(warehouse, inputs, LoadOptions(resume=True, **skip_options))
    assert (
        len(read_calls) == 1 and report["json_facts"] == warehouse.facts().count() > 0
    )

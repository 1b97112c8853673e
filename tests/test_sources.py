"""Source helpers that need no database or network."""

from tradewise.sources.jdbc import SourceNames, source_query


def test_source_query_maps_source_names_to_ours():
    # Names made up for the test.
    source = SourceNames(tables={"stock_ledger": "Moves"},
                         columns={"stock_ledger": {"vendor_id": "Party", "qty": "Pieces"}},
                         split_by={"stock_ledger": "MoveNo"})
    assert source_query("stock_ledger", source) == (
        "(SELECT Party AS vendor_id, product_id, warehouse_id, movement_type, Pieces AS qty, amount, "
        "MoveNo AS split_key FROM Moves) src")
    assert source_query("segments", source) == "(SELECT segment_id, description FROM segments) src"


def test_command_line_parses_parameters():
    from tradewise.__main__ import parse_params

    assert parse_params(["category=Rice", "start=2024-01-01", "end=null"]) == {
        "category": "Rice", "start": "2024-01-01", "end": None}

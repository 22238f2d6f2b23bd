import pytest

from tabloom.operators.profile import chi_square_pairs


def test_pairs_leave_out_rows_with_a_null(spark):
    rows = [("x", "p", "m")] * 3 + [("y", "q", "n")] * 3 + [("x", None, "n"), (None, "q", "m")]
    found = {(r.a, r.b): r for r in chi_square_pairs(spark.createDataFrame(rows, "a string, b string, c string"), ["a", "b", "c"], yates=False).collect()}
    assert {pair: r.n for pair, r in found.items()} == {("a", "b"): 6, ("a", "c"): 7, ("b", "c"): 7}
    assert found["a", "b"].cramers_v == pytest.approx(1)
    assert found["a", "c"].chi2 == pytest.approx(7 * 9 * 9 / (4 * 3 * 3 * 4))

"""Small document tables for the tests; every text in them is made up."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def odd_rows():
    """Documents with nulls, empty texts, a very long one, copies and repeated rows."""
    rows = [(i, f"Text {i % 13} é " * (i % 7), "en", f"s{i % 3}", None) for i in range(60)]
    return rows + [
        (100, None, None, None, None), (101, "", "en", None, 0), (102, "wörd " * 40_000, "de", "s1", 1),
        (None, "no id", "en", "", 1), (7, "TEXT", "en", "s0", 1), (7, "TEXT", "en", "s0", 1),
        (103, "text", "en", "S0", 1), (104, "TÉXT", "en", "s0", 1), (105, "tÉxt", "en", "s0", 1)]

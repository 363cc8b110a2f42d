"""Web archives of odd pages: malformed addresses, repeated rows, no rows, columns with names used inside."""

from geoposts.llm import warc

SCHEMA = "page_id long, url string, html string, id string, digest int, payload string"


def read_back(spark, folder):
    return warc.assemble_captures(warc.read_records(spark, folder)).collect()


def test_malformed_addresses_are_archived(spark, scratch):
    # Addresses made up for the test.
    urls = ["http://[abc/x", "https://", "http://a?q=1#part", "http://", "ftp://x/y", "no address", "", None, "http://a b/\n"]
    rows = [(i, url, f"<p>{i}</p>", "x", 1, "x") for i, url in enumerate(urls)]
    warc.write_captures(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/odd")
    captures = read_back(spark, f"{scratch}/odd")
    pages = {int(c.metadata[0]["fields"]["capture"]): c for c in captures}
    assert sorted(pages) == list(range(len(urls)))
    assert [bytes(pages[i].captured["payload"]).decode() for i in pages] == [f"<p>{i}</p>" for i in pages]
    assert pages[2].request["fields"]["host"] == "a"
    assert pages[0].request["fields"]["host"] == "[abc"


def test_repeated_and_missing_pages(spark, scratch):
    rows = [(1, "http://a/", "same", "x", 1, "x")] * 2 + [(2, "http://b/", "same", "x", 1, "x"), (None, None, None, "x", 1, "x")]
    warc.write_captures(spark.createDataFrame(rows, SCHEMA), f"{scratch}/repeated")
    captures = read_back(spark, f"{scratch}/repeated")
    kinds = sorted((c.metadata[0]["fields"]["capture"], c.captured["record_type"]) for c in captures)
    assert kinds == [("1", "response"), ("2", "revisit"), ("None", "response")]
    assert warc.write_captures(spark.createDataFrame([], SCHEMA), f"{scratch}/empty") == []
    assert read_back(spark, f"{scratch}/empty") == []

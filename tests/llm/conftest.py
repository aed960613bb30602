import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) or (doc_id, text, lang)."""
    def build(rows):
        rows = [(*r, "en", "made up", len(r[1] or ""))[:2] + (r[2] if len(r) > 2 else "en", "made up", len(r[1] or ""))
                for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build

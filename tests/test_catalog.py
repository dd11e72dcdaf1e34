"""Every ready-made query is documented: a docstring, and a mention in the README."""

import os

from peakstats import catalog

README = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")


def test_every_query_has_a_docstring_and_a_readme_entry():
    text = open(README).read()
    missing_doc = [name for name, summary in catalog.describe() if not summary]
    missing_readme = [name for name in catalog.queries() if f"`{name}`" not in text]
    assert not missing_doc and not missing_readme, (missing_doc, missing_readme)

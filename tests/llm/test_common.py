import pyarrow as pa
import pytest

from cyclebook.llm import common


@pytest.mark.parametrize("slices", [common.text_slices, lambda texts: common.sized_slices(texts, 1000)])
def test_free_memory_is_returned_after_the_last_slice(monkeypatch, slices):
    returned = []
    monkeypatch.setattr(common, "return_memory", lambda: returned.append(True))
    texts = [None if i % 7 == 0 else "word " * (i % 9) for i in range(600)]
    found = []
    for part in slices(pa.array(texts)):
        assert not returned
        found += part
    assert found == [t or "" for t in texts]
    assert returned == [True]


def test_memory_can_be_returned_at_any_time():
    common.return_memory()

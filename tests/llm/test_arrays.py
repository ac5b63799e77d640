import pyarrow as pa

from backbeat.llm.arrays import chunks


def test_slices_hold_a_mebibyte_of_text_and_longer_texts_stand_alone():
    sizes = [300_000] * 9 + [3_000_000] + [10] * 5
    batch = pa.RecordBatch.from_pydict({"text": ["x" * size for size in sizes]})
    found = [[len(text) for text in part.column("text").to_pylist()] for part in chunks(iter([batch]), "text")]
    assert [size for part in found for size in part] == sizes
    assert all(sum(part) <= 1 << 20 or len(part) == 1 for part in found)

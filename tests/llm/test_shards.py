import numpy as np
import pyarrow as pa

from basketline.llm.shards import FAN_OUT, _ShuffleExchange, _deserialize_rows


def test_two_stage_shuffle_limits_block_count_for_large_corpus():
    exchange = _ShuffleExchange(1_600, FAN_OUT)
    first_stage = exchange.pack(pa.table({"to": np.arange(1_600, dtype=np.int32)}))
    second_stage = [
        exchange.pack(_deserialize_rows(first_stage.slice(n, 1)), leg=1)
        for n in range(len(first_stage))
    ]
    assert [len(blocks) for blocks in (first_stage, *second_stage)] == [40] * 41
    output = pa.concat_tables(second_stage)
    assert (
        output["to"].to_pylist()
        == _deserialize_rows(output)["to"].to_pylist()
        == [*range(1_600)]
    )

"""Structured Streaming jobs that update tables incrementally as files arrive.

None of them sets a watermark. Records can arrive over a year late, and a single probe whose clock
reads 2036 would advance the watermark past all real data. Per-record state is therefore stored in
partitioned tables, and each batch reads only the affected partitions. The state store holds at most
one row per network. Every sink is idempotent, so batches can be replayed.

The ``stream_`` functions store a job's tables and checkpoint under one ``folder``, by default a new
one. When called again with the same folder, they resume from the checkpoint.
"""

"""Live tables, updated incrementally with Structured Streaming as rows reach the warehouse.

Rows can arrive weeks late and must still be counted, so no stream sets a watermark. Running
aggregates are kept in the RocksDB state store. Events needed by later batches are appended to a
ledger on shared storage, from which each batch reads only the relevant date partitions.
"""

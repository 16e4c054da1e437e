"""Structured Streaming jobs: the first-day features kept current while
readings and transfer events arrive, and extract files picked up as they
land. Every job keeps its progress in a checkpoint folder and writes its
results idempotently per micro-batch, so a restart neither loses nor
doubles rows."""

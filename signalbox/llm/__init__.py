"""Operations for preparing text corpora: classifiers, near-duplicate search, decontamination, packing.

Every operator takes DataFrames and returns DataFrames. Texts are read whole; work on
single texts runs in Arrow batches inside tasks, and everything that compares documents
is a Spark join, aggregation or keyed shuffle.
"""

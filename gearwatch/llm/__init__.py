"""Text operators for preparing training data: filtering, deduplication, encoding, packing and scoring.

Every operator takes DataFrames and returns DataFrames.  A null text counts
as an empty one, repeated rows give repeated results, an empty table gives
an empty result, and input columns named like a result column are replaced.
"""

"""Deduplicate within each batch before a shuffle, which streaming `dropDuplicates` does not do."""

import pandas as pd


def is_first_in_batch(keys: pd.Series) -> pd.Series:
    return ~keys.duplicated()

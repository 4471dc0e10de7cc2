import pandas as pd
import pytest


@pytest.fixture(scope="session")
def corpus_data(shop_data) -> str:
    return shop_data


@pytest.fixture(scope="session")
def corpus(corpus_data) -> pd.DataFrame:
    return pd.read_parquet(f"{corpus_data}/documents.parquet")

import pytest
from tokenizers import Tokenizer

from foldcraft.llm import jobs
from foldcraft.llm.tables import resolve_vocabulary_path


@pytest.fixture(scope="session")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_path(jobs.BYTE_PAIR_FILE)))

"""Near-duplicate detection by weighted MinHash over TF-IDF word shingles."""

from reelmart.llm.near_duplicates.classes import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from reelmart.llm.near_duplicates.similarity import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_classes"]

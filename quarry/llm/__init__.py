"""Operators that turn a document corpus into training data for language models.

License scans, sharding, token files, near-duplicate removal, fingerprints,
packing, token counts, benchmark decontamination, personal data, toxicity, spelling
variants, shared conversation openings and text quality.
Each module holds one operator; `jobs` applies them to the `documents` table.
"""

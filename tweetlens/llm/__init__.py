"""Preparing text collections for language-model training: de-duplication, archives,
fingerprints, similarity joins, mixing, secret scans, packing, scoring and filtering."""

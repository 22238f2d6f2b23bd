"""Column functions: seeded hashing, safe arithmetic, binning and distribution tails."""

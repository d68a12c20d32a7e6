"""End-to-end jobs over the bank, complaint, employer and transaction tables."""

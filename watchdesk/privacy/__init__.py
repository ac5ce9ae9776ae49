"""PII protection: masking, key pseudonymization and audits of residual exposure."""

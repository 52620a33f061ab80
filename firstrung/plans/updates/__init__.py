"""Incremental processing of posting updates, without a full reload of the stored tables."""

"""Generic, skew-tolerant DataFrame operators with no rebate-specific logic."""

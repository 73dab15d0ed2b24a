"""Lead-time, open-order and safety stock analytics."""

"""What-if tariff scenarios applied to suppliers, groups of orders and individual orders."""

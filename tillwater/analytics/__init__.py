"""Business reports on revenue, settlement, failed payments and traffic."""

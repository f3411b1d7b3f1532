"""The market data warehouse and the batch jobs that load and maintain it."""

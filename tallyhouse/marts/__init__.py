"""The star schema: staging views, five dimensions, the sales fact table, and change history."""

"""Low-cost estimates and samples for release planning. They never determine what is published."""

"""Patient documents: each patient's demographics and full history as one nested record."""

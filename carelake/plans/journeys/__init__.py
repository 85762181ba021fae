"""Patient journey analytics: readmissions, department transitions and concurrent encounters."""

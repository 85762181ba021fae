"""MLlib jobs: diagnosis pattern mining, readmission risk prediction and patient segmentation."""

"""Pipeline orchestration: refresh the layers in dependency order and reconcile them."""

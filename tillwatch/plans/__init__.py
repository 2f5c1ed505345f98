"""End-to-end workflows that turn raw inputs or saved outputs into the fraud team's deliverables."""

"""Small scripts that run on the workers inside SQL ``TRANSFORM`` steps."""

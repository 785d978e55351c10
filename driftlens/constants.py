"""Constants shared by feature extraction, training and prediction."""

IMAGE_SIZE = 64
FEATURE_COUNT = IMAGE_SIZE * IMAGE_SIZE
CLASS_COUNT = 121
MAX_PIXEL_VALUE = 255

# Counter-clockwise rotations, in degrees, used to augment every training image.
ROTATION_ANGLES = (0, 90, 180)

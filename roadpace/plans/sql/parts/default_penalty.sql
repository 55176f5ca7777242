0.3::DOUBLE AS strength, 0.8::DOUBLE AS mix
